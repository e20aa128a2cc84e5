"""Chat template for rendering conversation turns as a single string and parsing them back."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

# Inserted into control strings that appear in a message. Literal occurrences are doubled.
ESCAPE = "\N{SYMBOL FOR ESCAPE}"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `turn_start`, the role, `text_start`, the text and `turn_end`.

    These markers and the `reserved` strings are control strings. To prevent injection, any control
    string in a role or text has an escape character inserted after its first character.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        if any(
            len(text) < 2 or ESCAPE in text for text in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "a control string needs two characters, and none may be the escape"
            )
        if len(set(self.markers)) < 3:
            raise ValueError("the three markers must differ")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: str) -> str:
        text = text.replace(ESCAPE, 2 * ESCAPE)
        for control in (*self.markers, *self.reserved):
            while control in text:
                text = text.replace(control, control[0] + ESCAPE + control[1:])
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(f"{ESCAPE}(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns, returning the string and each text's character span."""
        segments, spans, offset = [], [], 0
        for role, text in turns:
            header = self.turn_start + self.escape(role) + self.text_start
            body = self.escape(text)
            segments += header, body, self.turn_end
            spans.append((offset + len(header), offset + len(header) + len(body)))
            offset = spans[-1][1] + len(self.turn_end)
        return "".join(segments), spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse a rendered string back into (role, text) turns."""
        turns = re.findall(
            "(.*?)".join(map(re.escape, self.markers)), rendered, re.DOTALL
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]
