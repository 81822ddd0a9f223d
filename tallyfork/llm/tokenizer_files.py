"""Load pretrained tokenizers on the driver for broadcast, so executors don't need a copy of the file."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyfork.llm.pretokens import CachedEncoder

# Vocabularies are broadcast. The largest in common use are about 35 MB.
MAX_TOKENIZER_FILE_BYTES = 64 * 1024 * 1024
_TEXTS_PER_CALL = 2048
# Serialized protobuf `normalizer_spec { add_dummy_prefix: false }`. Appending it to a model overrides that field.
NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
# Covers every kind of pre-token boundary, along with whitespace that tokenizers often normalize.
_PROBE_TEXT = "  One, two.\nThree   1.5,2 it's\n\n été.  e.g., \t x\r\n"


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file, raising ValueError if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_TOKENIZER_FILE_BYTES:
        raise ValueError(
            f"{path} has over {MAX_TOKENIZER_FILE_BYTES} bytes, too many for a tokenizer."
        )
    return Path(path).read_bytes()


@dataclass
class JsonTokenizer:
    """Hugging Face `tokenizers` wrapper. Special tokens in the text are recognized, but none are added."""

    content: bytes

    @cached_property
    def encoder(self) -> CachedEncoder:
        return CachedEncoder(self.encode_whole)

    def prepared(self, texts: pa.Array) -> pa.Array:
        return texts

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._library.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        ]

    @cached_property
    def _library(self) -> Tokenizer:
        # A task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


@dataclass
class PieceTokenizer:
    """SentencePiece model wrapper. Special tokens in the text are treated as plain text."""

    content: bytes

    @cached_property
    def encoder(self) -> CachedEncoder:
        model = SentencePieceProcessor(model_proto=self.content + NO_LEADING_SPACE)
        return CachedEncoder(partial(model.encode, num_threads=1))

    def prepared(self, texts: pa.Array) -> pa.Array:
        """Prepend the model's dummy prefix space to non-empty texts, so that only the first pre-token gets it."""
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        return SentencePieceProcessor(model_proto=self.content).encode(
            texts, num_threads=1
        )


def open_tokenizer(path: str) -> JsonTokenizer | PieceTokenizer:
    """Load a `.model` or `.json` tokenizer for broadcast. Pass texts through `prepared` before using its `encoder`.

    Raises ValueError if splitting a probe text into pre-tokens changes its encoding.
    """
    tokenizer_cls = PieceTokenizer if path.endswith(".model") else JsonTokenizer
    content = read_tokenizer_file(path)
    probe = tokenizer_cls(content)
    if probe.encoder.encode_texts(
        probe.prepared(pa.array([_PROBE_TEXT]))
    ).to_pylist() != probe.encode_whole([_PROBE_TEXT]):
        raise ValueError(
            f"{path} looks across words, so its texts can't be encoded pre-token by pre-token."
        )
    return tokenizer_cls(content)
