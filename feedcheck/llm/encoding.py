"""Token ids of many texts, with each distinct word encoded once per worker.

Byte-pair encoders never merge across the start of a space-separated word, so the ids of a
text are those of its words in order. Workers keep the ids of the words they have met; a
batch is split, reduced to its distinct words and put together again by array operations.
Texts in which touching spaces would form a token of their own are encoded whole.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_WORDS = 1_000_000
ENCODED_CHARS = 500_000  # given to the tokenizer at once; its results take far more memory than ids
JOINED = 16
_CASELESS = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``encode_many`` maps strings to lists of ids. ``joint`` is what precedes every word but
    a text's first; ``whole`` says which texts must be encoded in one go. ``glue`` stands
    between words that are encoded together: it gives one id of its own and changes no other.
    ``plain`` may replace characters by others that the encoder treats alike, so that fewer
    distinct words are left.
    """

    def __init__(self, encode_many: Callable, joint: str, glue: str, whole: Callable[[str], bool], plain: Callable[[str], str] | None = None, cached: int = CACHED_WORDS):
        self.encode_many, self.plain, self.cached = encode_many, plain, cached
        self.joint, self.glue, self.whole = joint, glue, whole
        one = encode_many([joint + "a"])[0]
        both = encode_many([f"{joint}a{glue}{joint}a"])[0]
        if both[: len(one)] != one or both[len(one) + 1 :] != one:
            raise ValueError("the separator changes the ids of its neighbours")
        self.mark = both[len(one)]
        self.words: dict[str, bytes] = {}

    def _direct(self, texts: list[str]) -> list[bytes]:
        parts = slices([texts], 0, ENCODED_CHARS)
        return [np.asarray(ids, "<u4").tobytes() for (part,) in parts for ids in self.encode_many(part)]

    def _learn(self, words: list[str]) -> None:
        if len(self.words) > self.cached:
            self.words.clear()
        sign = self.glue.strip(" ")
        odd = [w for w in words if not w or sign in w]
        self.words.update(zip(odd, self._direct([self.joint + w for w in odd]), strict=True))
        plain = [w for w in words if w and sign not in w]
        groups = [plain[i : i + JOINED] for i in range(0, len(plain), JOINED)]
        texts = [self.glue.join([self.joint + w for w in g]) for g in groups]
        for group, data in zip(groups, self._direct(texts), strict=True):
            ends = [*(4 * np.flatnonzero(np.frombuffer(data, "<u4") == self.mark)).tolist(), len(data)]
            start = 0
            for word, end in zip(group, ends, strict=True):
                self.words[word] = data[start:end]
                start = end + 4

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        alone = [i for i, t in enumerate(texts) if t and self.whole(t)]
        split = [t and self.plain(t) for t in texts] if self.plain else list(texts)
        for i in alone:
            split[i] = None
        lists = pc.split_pattern(pa.array(split, pa.large_string()), " ")
        counts = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
        coded = pc.dictionary_encode(lists.flatten())
        use, words = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        missing = [w for w in words if w not in self.words]
        self._learn(missing)
        if missing and len(self.words) <= len(missing):  # the store was emptied
            self._learn([w for w in words if w not in self.words])
        ids = [self.words[w] for w in words]
        ends = np.cumsum(counts)
        if self.joint:  # a text's first word has nothing before it
            first = (ends - counts)[counts > 0]
            heads = self._direct([words[i] for i in use[first]])
            use = use.astype(np.int64)
            use[first] = np.arange(len(ids), len(ids) + len(heads))
            ids += heads
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        each = sizes[use]
        until = np.cumsum(each)
        at = np.arange(until[-1] if len(until) else 0) + np.repeat(starts[use] - until + each, each)
        data = np.frombuffer(b"".join(ids), "<u4")[at].tobytes()
        cuts = 4 * np.concatenate([[0], until])[np.concatenate([[0], ends])]
        out = [data[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        for i, one in zip(alone, self._direct([texts[i] for i in alone]), strict=True):
            out[i] = one
        return out


@functools.cache
def json_encoder(path: str) -> WordEncoder:
    """Encoder for a tokenizers JSON file; kept per worker.

    No special tokens are added, but those that a text spells out are recognised, as the
    tokenizer does by default; such texts are encoded whole. Vocabularies that drop white space
    and case take words alone; byte-level ones keep a word's leading space with it.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def spelt_out(text: str) -> bool:
        return any(token in text for token in added)

    def encode_many(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if encode_many([" "])[0]:
        return WordEncoder(encode_many, " ", "\n", lambda t: "  " in t or "\xa0" in t or spelt_out(t))
    caseless = encode_many(["A"]) == encode_many(["a"])
    return WordEncoder(encode_many, "", " \0 ", spelt_out, _lower_and_spaced if caseless else None)


def _lower_and_spaced(text: str) -> str:
    """A-Z in lower case and ASCII white space as spaces."""
    return text.encode("utf-8", "surrogatepass").translate(_CASELESS).decode("utf-8", "surrogatepass")


@functools.cache
def piece_encoder(path: str) -> WordEncoder:
    """Encoder for a SentencePiece model that puts a space before every text; kept per worker."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return WordEncoder(
        lambda texts: model.encode(texts, num_threads=1), "", "\n ",
        lambda t: "  " in t or t[0] == " " or t[-1] == " ",
        cached=200_000,  # chunks of giant texts need the room
    )


def text_slices(batch: pa.RecordBatch, column: str | int, max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``max_bytes`` of the text in ``column``."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    edges = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def slices(columns: list[list], text_column: int, max_chars: int = 2_000_000) -> Iterator[list[list]]:
    """Cut aligned column lists so that each slice holds about ``max_chars`` of text."""
    start = size = 0
    for i, text in enumerate(columns[text_column]):
        size += len(text or "")
        if size >= max_chars:
            yield [c[start : i + 1] for c in columns]
            start, size = i + 1, 0
    if start < len(columns[text_column]):
        yield [c[start:] for c in columns]
