"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

Merges of one word never look arbitrarily far ahead: whether a token is formed depends on a
bounded number of symbols to its right, which follows from the merge list alone.  The encoder computes
that bound once.  It then reads a word of any length through a small window and emits a token
as soon as enough text lies behind it for its end to be final.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

BLOCK_CHARS = 1 << 20
CACHED_WORDS = 250_000
#: White space by the Unicode property; Python's own notion has four control characters more.
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
_EXTRA = re.compile("[\x1c-\x1f]")


def blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """Cut a long text before white space, at about ``size`` characters each."""
    start = 0
    while len(text) - start > size:
        gap = _SPACE.search(text, start + size)
        if gap is None:
            break
        yield text[start:gap.start()]
        start = gap.start()
    yield text[start:] if start else text


def _latin(text: str) -> bool:
    """Whether a text is all Latin-1, which is its own composed form."""
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def split_words(text: str) -> list[str]:
    """The parts of a text between Unicode white space."""
    return [w for w in _SPACE.split(text) if w] if _EXTRA.search(text) else text.split()


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself
    where it is printable, else the next free one from 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Transducer:
    """Encodes a stream of symbols by a ranked merge list, with bounded lookahead.

    Symbols and tokens are numbers: ``ids`` numbers every token, ``sizes`` has their lengths in
    characters, which is at least the number of symbols each was merged from.
    """

    def __init__(self, merges: list[tuple[str, str]], ids: dict[str, int], sizes: dict[int, int]) -> None:
        self.sizes = sizes
        #: rank and merged token of each pair; a pair is one number, which is quicker to look up
        self.ranks: dict[int, int] = {}
        self.made: list[int] = []
        for left, right in merges:
            self.ranks[ids[left] << 32 | ids[right]] = len(self.made)
            self.made.append(ids[left + right])

    @cached_property
    def lookahead(self) -> int:
        """How many symbols right of a token's end can decide whether the token ends there.

        A token's right part may be taken by an earlier merge with what follows it, whose own forming
        depends on what follows in turn.  Merges only depend on earlier ones, so one pass in rank order
        gives each token's reach.
        """
        reach: dict[int, int] = {}
        taken: dict[int, int] = {}
        most = 1
        for pair, rank in self.ranks.items():
            left, right, token = pair >> 32, pair & 0xFFFFFFFF, self.made[rank]
            beyond = self.sizes[right] + max(reach.get(right, 0), taken.get(right, 0))
            reach[token] = max(reach.get(token, 0), reach.get(right, 0), taken.get(right, 0),
                               reach.get(left, 0) - self.sizes[right])
            taken[left] = max(taken.get(left, 0), beyond)
            most = max(most, beyond, reach[token])
        return most

    def merge(self, symbols: list[int]) -> tuple[list[int], list[int]]:
        """Merge the best-ranked pair, the leftmost first, until no pair is in the list.

        Returns the tokens and how many symbols each was merged from.
        """
        rank, made = self.ranks.get, self.made
        none = len(made)
        parts, widths = list(symbols), [1] * len(symbols)
        order = [rank(a << 32 | b, none) for a, b in zip(parts, parts[1:])]
        while order:
            best = min(order)
            if best == none:
                break
            at = order.index(best)
            parts[at] = token = made[best]
            widths[at] += widths[at + 1]
            del parts[at + 1], widths[at + 1], order[at]
            if at:
                order[at - 1] = rank(parts[at - 1] << 32 | token, none)
            if at < len(order):
                order[at] = rank(token << 32 | parts[at + 1], none)
        return parts, widths

    def stream(self, symbols: Iterable[int], block: int = 256) -> Iterator[int]:
        """Tokens of a word of any length; holds about ``block`` symbols beyond the lookahead.

        No merge crosses the end of an emitted token, so the rest is encoded by itself.
        """
        window: list[int] = []
        for symbol in symbols:
            window.append(symbol)
            if len(window) >= block + 2 * self.lookahead:
                used = 0
                for token, width in zip(*self.merge(window)):
                    if used + width + self.lookahead > len(window):
                        break
                    used += width
                    yield token
                del window[:used]
        yield from self.merge(window)[0]


class WordEncoder:
    """Encodes and decodes as a tokenizer file of the word-end kind says.

    Such a file composes characters (NFC), lower-cases them, drops white space, splits words by a
    pattern and marks the last symbol of each.  Ids of frequent words are remembered, in a bounded
    table.  Texts beyond Latin-1 are normalized and split by the tokenizers library, as character tables
    differ between Unicode versions.
    """

    def __init__(self, spec: str) -> None:
        rules, model = (data := json.loads(spec))["pre_tokenizer"]["pretokenizers"], data["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.names = {i: t for t, i in (self.vocab | self.special).items()}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        sizes = {i: max(1, len(t.removesuffix(self.end))) for t, i in self.vocab.items()}
        self.transducer = Transducer(merges, self.vocab, sizes)
        self.pattern = regex.compile(next(r["pattern"]["Regex"] for r in rules if r["type"] == "Split"))
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.letters = byte_letters()
        self.inner = [self.vocab.get(self.letters[b]) for b in range(256)]
        self.last = [self.vocab.get(self.letters[b] + self.end) for b in range(256)]
        whole = Tokenizer.from_str(spec)
        self.normalizer, self.splitter = whole.normalizer, whole.pre_tokenizer
        self.known: dict[str, list[int]] = {}
        self.older: dict[str, list[int]] = {}

    def _piece(self, raw: bytes) -> Iterable[int]:
        inner = self.inner
        symbols = [*map(inner.__getitem__, raw[:-1]), self.last[raw[-1]]]
        if None in symbols:
            symbols = [s for s in symbols if s is not None]
        return self.transducer.stream(symbols) if len(raw) > 1000 else self.transducer.merge(symbols)[0]

    def _word(self, word: str) -> list[int]:
        if (ids := self.older.get(word)) is None:
            if word.isalpha() and word.isascii():
                pieces = [word.encode()]
            elif _latin(word):
                pieces = self.pattern.findall(word)
                if len(pieces) > 1:  # most of these are words met before, with other punctuation
                    return self._keep(word, [i for p in pieces for i in self.known.get(p) or self._word(p)])
                pieces = [piece.encode() for piece in pieces]
            else:
                byte = {letter: b for b, letter in self.letters.items()}
                pieces = [bytes(map(byte.__getitem__, piece)) for piece, _ in self.splitter.pre_tokenize_str(word)]
            ids = [i for piece in pieces for i in self._piece(piece)]
        return self._keep(word, ids)

    def _keep(self, word: str, ids: list[int]) -> list[int]:
        if len(word) <= 64:
            if len(self.known) >= CACHED_WORDS:
                self.known, self.older = {}, self.known
            self.known[word] = ids
        return ids

    def encode(self, text: str | None) -> Iterator[list[int]]:
        """Ids of a text, in lists for about a million characters each (null: none)."""
        for block in blocks(text or ""):
            ids: list[int] = []
            for part in self.special_split.split(block) if self.special_split else [block]:
                if part in self.special:
                    ids.append(self.special[part])
                    continue
                plain = part.lower() if _latin(part) else self.normalizer.normalize_str(part)
                for word in split_words(plain):
                    ids += self.known.get(word) or self._word(word)
            yield ids

    def readable(self, ids: Iterable[int]) -> str:
        """The text behind ids: bytes are put together across tokens, word ends become spaces."""
        return "".join(ByteText(self).feed(ids)).rstrip(" ")


class ByteText:
    """State machine from ids to text: keeps the bytes of an unfinished character between calls."""

    def __init__(self, encoder: WordEncoder) -> None:
        self.names, self.end = encoder.names, encoder.end
        self.special = set(encoder.special)
        self.values = {letter: byte for byte, letter in encoder.letters.items()}
        self.pending = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> Iterator[str]:
        for token in map(self.names.__getitem__, ids):
            if token in self.special:
                yield self.pending.decode(b"", True) + token + " "
                continue
            closes = bool(self.end) and token.endswith(self.end)
            letters = token[:-len(self.end)] if closes else token
            yield self.pending.decode(bytes(map(self.values.__getitem__, letters)), closes)
            if closes:
                yield " "


_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def encode_documents(docs: DataFrame, spec: str, with_ids: bool = False) -> DataFrame:
    """Encode each whole text and decode the ids again.

    ``docs`` needs ``doc_id`` and ``text``; ``spec`` is the content of a tokenizer file.  Returns one row
    per input row: ``doc_id``, ``n_tokens``, the SHA-256 of the decimal ids joined by a space, and that of the
    decoded text, in which token texts are joined by a space, word ends included.  ``with_ids`` adds the
    ids themselves (``ids``), which ``WordEncoder.readable`` turns into plain text.  A null or empty text has no tokens.
    """
    sent = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(sent.value)
        digits = {i: str(i) for i in encoder.names}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                count, ids_hash, text_hash, kept = 0, hashlib.sha256(), hashlib.sha256(), []
                for ids in encoder.encode(text.as_py()):
                    if not ids:
                        continue
                    gap = " " if count else ""
                    ids_hash.update((gap + " ".join(map(digits.__getitem__, ids))).encode())
                    text_hash.update((gap + " ".join(map(encoder.names.__getitem__, ids))).encode())
                    count += len(ids)
                    if with_ids:
                        kept += ids
                row = (doc_id, count, ids_hash.hexdigest(), text_hash.hexdigest())
                rows.append((*row, kept) if with_ids else row)
            if rows:
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])

    schema = _SCHEMA + (", ids array<int>" if with_ids else "")
    return docs.select("doc_id", "text").mapInArrow(run, schema)
