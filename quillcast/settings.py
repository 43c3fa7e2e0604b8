"""Model settings that a scoring job needs in addition to the weights."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from quillcast.functions.scores import LOGIT_THRESHOLD
from quillcast.functions.text import DEFAULT_LIMITS, TextLimits
from quillcast.network.shape import DEFAULT_SHAPE, NetworkShape


@dataclass(frozen=True)
class ModelSettings:
    """Layer sizes, text limits and the logit threshold for flagging a question. Stored with every checkpoint."""

    shape: NetworkShape = DEFAULT_SHAPE
    limits: TextLimits = DEFAULT_LIMITS
    logit_threshold: float = LOGIT_THRESHOLD

    def __post_init__(self) -> None:
        if self.limits.sentences < 1 or self.limits.tokens < max(
            self.shape.filter_widths
        ):
            raise ValueError(
                "the network needs a sentence, and at least as many tokens as its widest filter"
            )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> ModelSettings:
        config = json.loads(text)
        sizes = {
            name: tuple(size) if isinstance(size, list) else size
            for name, size in config["shape"].items()
        }
        return cls(
            NetworkShape(**sizes),
            TextLimits(**config["limits"]),
            config["logit_threshold"],
        )


DEFAULT_SETTINGS = ModelSettings()
