"""CLI tests for the text jobs, using synthetic documents."""

import pytest

from tastegrid import cli
from tastegrid.llm import jobs
from tastegrid.llm.__main__ import main
from tastegrid.sources.versioned import read_result
from tests.llm.corpus import bag, documents, generate_text


@pytest.mark.parametrize("name", cli.discover_jobs([jobs]))
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"tastegrid.llm {name}" in capsys.readouterr().out


def test_passes_options_to_operator_and_writes_result(spark, tmp_path):
    rows = [(n, generate_text(n, 10), "en", source) for n, source in enumerate("ab")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    options = "--weights 1 3 --volume 2 --max-epochs 3".split()
    main(["source_mix", str(tmp_path), "--output", f"{tmp_path}/out", *options])
    result = read_result(spark, f"{tmp_path}/out/result")
    assert bag(result, "source", "copies", "taken") == {
        ("a", 1, 10): 1,
        ("b", 3, 30): 1,
    }
