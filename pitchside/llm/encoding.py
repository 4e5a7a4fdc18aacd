"""Token ids of whole texts, computed inside Spark tasks."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa

#: Parts of words whose ids a task remembers; beyond it, it starts afresh.
REMEMBERED = 600_000
#: Words encoded in one call.
WORDS_PER_CALL = 512

# Kinds of bytes.  Tokens end between a letter, a digit and a mark and after each digit.
# An apostrophe may belong to the letters after it, so it counts as OTHER, like all beyond ASCII.
SPACE, LETTER, DIGIT, MARK, OTHER = range(5)
_SPACES = b" \n\r\t"
_KIND = np.full(256, OTHER, np.uint8)
for _kind, _bytes in ((MARK, range(33, 127)), (SPACE, _SPACES), (DIGIT, b"0123456789"), (OTHER, b"'"),
                      (LETTER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")):
    _KIND[list(_bytes)] = _kind


def _starts(kind: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Marks the bytes at which a part of a word starts."""
    before, here = kind[:-1], kind[1:]
    start = kind != SPACE
    start[1:] &= (before == SPACE) | ((before != OTHER) & (here != OTHER) & ((before != here) | (here == DIGIT)))
    texts = texts[texts < len(kind)]
    start[texts] = kind[texts] != SPACE
    return start


class Encoder:
    """Encodes texts with a ``tokenizers`` file, without special tokens around them.

    Tokenizers that lower-case, drop white space and mark the end of a word give
    letters, digits and punctuation marks the same ids no matter what stands around
    them.  For those, each batch is cut into such parts, each distinct part is encoded
    once and its ids are remembered, which is several times faster and gives the same
    ids as encoding the whole text.  Every other tokenizer encodes whole texts.
    """

    def __init__(self, path: str):
        import tokenizers

        with open(path, encoding="utf-8") as file:
            content = file.read()
        spec = json.loads(content)
        self._tokenizer = tokenizers.Tokenizer.from_str(content)
        size = self._tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2") if size <= 1 << 16 else np.dtype("<u4")
        mark = spec["model"].get("end_of_word_suffix")
        cut = json.dumps(spec.get("pre_tokenizer"))
        self._by_part = (bool(mark) and r"[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+" in cut and '"Removed"' in cut
                         and '"Lowercase"' in json.dumps(spec.get("normalizer")))
        if self._by_part:
            self._special = [x["content"].lower().encode() for x in spec.get("added_tokens", [])]
            self._last = np.zeros(size, dtype=bool)
            for token, i in self._tokenizer.get_vocab().items():
                self._last[i] = token.endswith(mark)
            self._known: dict[str, bytes] = {}

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=self.dtype).tobytes() for x in found]

    def _encode_letters(self, words: list[str]) -> None:
        """Words of letters only, many to a call: each ends at its end-of-word token."""
        width = self.dtype.itemsize
        for i in range(0, len(words), WORDS_PER_CALL):
            some = words[i:i + WORDS_PER_CALL]
            found = self._tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)
            ids = np.array(found[0].ids, dtype=self.dtype)
            ends = (np.flatnonzero(self._last[ids]) + 1) * width
            if len(ends) == len(some):
                data, ends = ids.tobytes(), ends.tolist()
                self._known.update(zip(some, map(data.__getitem__, map(slice, [0, *ends], ends))))
            else:  # a letter that lower-cases to more than letters
                self._known.update(zip(some, self._encode_each(some)))

    def _ids_of(self, parts: list[str]) -> list[bytes]:
        if len(self._known) > REMEMBERED:
            self._known = {}
        new = [part for part in parts if part not in self._known]
        self._encode_letters(list(filter(str.isalpha, new)))
        others = [part for part in new if not part.isalpha()]
        self._known.update(zip(others, self._encode_each(others)))
        return list(map(self._known.__getitem__, parts))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Little-endian ids of each text, ``dtype`` wide; none for a null text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        if offsets[0] == offsets[-1]:
            return [b""] * len(texts)
        data = texts.buffers()[2][offsets[0]:offsets[-1]].to_pybytes().lower()
        if not self._by_part or any(x in data for x in self._special):
            return self._encode_each(texts.to_pylist())
        offsets = offsets - offsets[0]
        kind = np.frombuffer(data.translate(_KIND.tobytes()), np.uint8)
        start = _starts(kind, offsets[:-1])
        solid = kind != SPACE
        # Parts side by side, without the space between them, are an Arrow array.
        edges = np.append(np.flatnonzero(start[solid]), np.count_nonzero(solid))
        parts = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data.translate(None, _SPACES))).dictionary_encode()
        ids = pa.array(self._ids_of(parts.dictionary.to_pylist()), pa.large_binary()).take(parts.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64) if len(ids) else np.zeros(1, np.int64)
        ids = ids.buffers()[2].to_pybytes() if len(ids) else b""
        bounds = ends[np.searchsorted(np.flatnonzero(start), offsets)].tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]


def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker.

    Each task brings this function along anew, so the encoder is kept in a module that
    stays loaded.
    """
    import tokenizers

    kept = vars(tokenizers).setdefault("_kept_encoders", {})
    if path not in kept:
        kept[path] = Encoder(path)
    return kept[path]


def slices(batch: pa.RecordBatch, column: str, limit: int = 2_000_000):
    """Parts of ``batch`` with about ``limit`` bytes of text each, so that one
    batch of long texts doesn't multiply its size in memory."""
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    edges = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *edges], [*edges, batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)
