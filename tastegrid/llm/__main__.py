"""The command line: `python -m tastegrid.llm JOB INPUT [--output FOLDER] [job options]`."""

from collections.abc import Sequence

from tastegrid import cli
from tastegrid.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one text job and show the first rows of its result."""
    cli.main(
        argv,
        cli.build_parser([jobs], "tastegrid.llm", "Text for language models on Spark."),
    )


if __name__ == "__main__":
    main()
