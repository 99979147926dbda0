"""How the tokens of two tokenizers correspond, counted over a whole corpus.

Both tokenizers cut the same bytes, so where a token of each ends at the same byte, the two
are linked, and everything since the previous such byte is one group. The first pass counts
every linked pair of ids; the second aligns the documents again and looks the counts up.

Linked tokens end together, so the bytes of one are the end of the other's. The two
vocabularies alone therefore tell all pairs that can ever be linked, a few hundred thousand
at any size of the corpus. A minimal perfect hash numbers them, each task counts in one dense
vector, and the vectors are summed as a tree.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.perfect_hash import PerfectHash
from staffcast.sources.tables import read_table

if TYPE_CHECKING:
    import tiktoken

ALIGNMENT = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"
NAMES = [column.split()[0] for column in ALIGNMENT.split(", ")]
#: Aligned segments that a task remembers, about 200 MB.
REMEMBERED = 600_000
#: How byte-level tokenizers cut a text before they merge: contractions, letters, digits, signs, white space.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that is more than one blank between two words.
_WIDE = re.compile(r"\s\s|\s$")
#: The start of a word after a single blank.
_CUT = re.compile(r"(?<=\S) (?=\S)")


def byte_level_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the letters from
    U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of two tokenizer files, so that tasks need no access to the files.

    ``first`` is a byte-level BPE tokenizer in JSON whose ids follow the order of its merges,
    ``second`` a sentencepiece BPE model with byte fallback that puts a blank before each text.
    """

    first: str
    second: bytes

    @staticmethod
    def read(first: str, second: str) -> TokenizerPair:
        with open(first, encoding="utf-8") as a, open(second, "rb") as b:
            return TokenizerPair(a.read(), b.read())

    def first_bytes(self) -> list[bytes]:
        """The bytes of each id of the first tokenizer."""
        byte = byte_level_letters()
        vocabulary = json.loads(self.first)["model"]["vocab"]
        out = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if all(letter in byte for letter in token):
                out[i] = bytes(byte[letter] for letter in token)
        return out

    def first_encoder(self) -> tiktoken.Encoding:
        """The first tokenizer; strings of special tokens are plain text to it."""
        import tiktoken

        model, ranks = json.loads(self.first)["model"], self.first_bytes()
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the first tokenizer do not follow the order of its merges")
        ids = {token: i for i, token in enumerate(ranks) if len(token) == 1}
        ids |= {ranks[i]: i for i in merged}
        return tiktoken.Encoding("first", pat_str=PRETOKENS, mergeable_ranks=ids, special_tokens={})

    def second_bytes(self) -> list[bytes]:
        """The bytes of each id of the second tokenizer; control ids have none."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=self.second)
        out = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                out.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                out.append(b"")
            else:
                out.append(piece.replace("▁", " ").encode())
        return out


def _key(a: int, b: int) -> int:
    return a << 32 | b


def linkable_pairs(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """Keys of all pairs of ids of which one's bytes are the end of the other's."""

    def by_bytes(tokens: list[bytes]) -> dict[bytes, list[int]]:
        ids: dict[bytes, list[int]] = {}
        for i, token in enumerate(tokens):
            if token:
                ids.setdefault(token, []).append(i)
        return ids

    firsts, seconds = by_bytes(first), by_bytes(second)
    pairs = [
        _key(a, b) for a, token in enumerate(first) for at in range(len(token)) for b in seconds.get(token[at:], ())
    ]
    pairs += [
        _key(a, b) for b, token in enumerate(second) for at in range(1, len(token)) for a in firsts.get(token[at:], ())
    ]
    return np.array(pairs, np.uint64)


def segments(text: str | None) -> list[str]:
    """Cut a text at single blanks between words; the blank itself is left out.

    Neither tokenizer has tokens that go on past the blank before a word, so a text's
    tokens are those of its segments, each read with one blank before it.
    """
    if not text:
        return []
    return _CUT.split(text) if text[0].isspace() or _WIDE.search(text) else text.split(" ")


def unknown(cut: list[list[str]], known: dict[str, int]) -> list[str]:
    """The distinct segments that are not known yet."""
    return [word for word in dict.fromkeys(chain.from_iterable(cut)) if word not in known]


def chunks(texts: Iterable[str | None], letters: int = 1_000_000) -> Iterator[list[str | None]]:
    """Group texts so that each group but for its last text stays below ``letters``."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= letters:
            yield group
            group, size = [], 0
    if group:
        yield group


class Aligner:
    """Aligns texts inside a task; words repeat, so aligned segments are remembered.

    ``links`` holds the numbers of the linked pairs, segment after segment, ``sizes`` how many each
    segment has, with its token counts and whether both tokenizers give its bytes back.
    """

    def __init__(self, pair: TokenizerPair, index: PerfectHash):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = pair.first_encoder(), SentencePieceProcessor(model_proto=pair.second)
        self.first, self.second = pair.first_bytes(), pair.second_bytes()
        self.lengths = [np.array([len(token) for token in tokens]) for tokens in (self.first, self.second)]
        self.index = index
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.links = np.empty(0, np.int32)
        self.sizes = np.empty((0, 4), np.int64)

    def learn(self, new: list[str]) -> tuple[np.ndarray, ...]:
        """Align new segments; returns both token lists and the places in them that are linked."""
        a, b = [self.a.encode_ordinary(" " + word) for word in new], self.b.encode(new, num_threads=1)
        valid = [
            b"".join([self.first[i] for i in x]) == (" " + word).encode() == b"".join([self.second[i] for i in y])
            for word, x, y in zip(new, a, b, strict=True)
        ]
        if not all(valid):
            a, b = ([ids if good else [] for ids, good in zip(lists, valid, strict=True)] for lists in (a, b))
        n_a, n_b = (np.fromiter(map(len, lists), np.int64, len(new)) for lists in (a, b))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(lists), np.int64) for lists in (a, b))
        ends_a, ends_b = np.cumsum(self.lengths[0][ids_a]), np.cumsum(self.lengths[1][ids_b])
        _, at_a, at_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        n_links = np.bincount(np.repeat(np.arange(len(new)), n_a)[at_a], minlength=len(new))
        numbers = self.index.numbers(ids_a[at_a] << 32 | ids_b[at_b])
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True))
        self.links = np.concatenate((self.links, numbers.astype(np.int32)))
        self.sizes = np.concatenate((self.sizes, np.stack((valid, n_a, n_b, n_links), axis=1)))
        return ids_a, ids_b, at_a, at_b

    def find(self, cut: list[list[str]]) -> list[np.ndarray]:
        """Where the segments of each text are remembered; none for texts that are not comparable."""
        places = [np.fromiter(map(self.place.__getitem__, words), np.int64, len(words)) for words in cut]
        return [at if self.sizes[at, 0].all() else at[:0] for at in places]


def group_texts(ids_a: np.ndarray, ids_b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Write linked token lists as ``a1,a2|b1;a3|b2,b3;``; also returns where each group ends."""
    place_a, place_b = np.arange(len(ids_a)), np.arange(len(ids_b))
    order_a = place_a + np.concatenate(([0], at_b + 1))[np.searchsorted(at_a, place_a)]
    order_b = place_b + (at_a + 1)[np.searchsorted(at_b, place_b)]
    ids, marks = np.empty(len(ids_a) + len(ids_b), np.int64), np.full(len(ids_a) + len(ids_b), ord(","), np.uint8)
    ids[order_a], ids[order_b] = ids_a, ids_b
    marks[order_a[at_a]], marks[order_b[at_b]] = ord("|"), ord(";")
    powers = 10 ** np.arange(len(str(ids.max(initial=0))) - 1, -1, -1)
    letters = np.empty((len(ids), len(powers) + 1), np.uint8)
    letters[:, :-1] = ids[:, None] // powers % 10 + ord("0")
    letters[:, -1] = marks
    written = np.ones(letters.shape, bool)
    written[:, :-2] = ids[:, None] >= powers[:-1]
    return letters[written].tobytes(), np.cumsum(written.sum(axis=1))[order_b[at_b]]


def count_pairs(texts: DataFrame, pair: TokenizerPair, index: PerfectHash) -> np.ndarray:
    """How often each pair of ids is linked in column ``text``, by the pair's number in ``index``.

    Every task counts in one vector; the vectors are summed as a tree.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, aligner, times = np.zeros(len(index), np.int64), Aligner(pair, index), np.empty(0, np.int64)

        def add() -> None:
            np.add.at(total, aligner.links, np.repeat(times, aligner.sizes[: len(times), 3]))

        for group in chain.from_iterable(chunks(batch.column(0).to_pylist()) for batch in batches):
            cut = [segments(text) for text in group]
            if new := unknown(cut, aligner.place):
                if len(aligner.place) + len(new) > REMEMBERED:
                    add()
                    aligner.forget()
                    times, new = np.empty(0, np.int64), unknown(cut, {})
                aligner.learn(new)
            found = np.bincount(np.concatenate(aligner.find(cut)), minlength=len(aligner.place))
            found[: len(times)] += times
            times = found
        add()
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    vectors = texts.select("text").mapInArrow(count, "counts binary").rdd.map(lambda r: np.frombuffer(r[0], np.int64))
    return vectors.treeAggregate(np.zeros(len(index), np.int64), np.add, np.add)


def align_tokenizers(documents: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Add to every row how the tokens of its whole ``text`` correspond in both tokenizers.

    Columns: token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose
    pair is the most frequent of its second id in the corpus, ties included), ``count_sum`` (the
    corpus-wide counts of its links) and ``groups`` as text, ``a1,a2|b1;a3|b2,b3``. Texts that are
    null or empty, or that one of the tokenizers does not give back byte by byte, have zeros and
    no groups. Columns that already have these names are replaced.
    """
    return _with_alignment(documents, pair, digest=False)


def _with_alignment(documents: DataFrame, pair: TokenizerPair, digest: bool) -> DataFrame:
    index = PerfectHash(linkable_pairs(pair.first_bytes(), pair.second_bytes()))
    counts = count_pairs(documents, pair, index)
    second = (index.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(second.max() + 1, np.int64)
    np.maximum.at(highest, second, counts)
    best = counts == highest[second]

    @F.pandas_udf(ALIGNMENT)
    def alignment(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner, groups, sums = Aligner(pair, index), [], np.empty((0, 5), np.int64)
        for texts in batches:
            rows = []
            for group in chunks(texts):
                cut = [segments(text) for text in group]
                if new := unknown(cut, aligner.place):
                    if len(aligner.place) + len(new) > REMEMBERED:
                        aligner.forget()
                        groups, sums, new = [], sums[:0], unknown(cut, {})
                    written, ends = group_texts(*aligner.learn(new))
                    sizes = aligner.sizes[-len(new) :]
                    last = np.cumsum(sizes[:, 3])
                    stops = np.concatenate(([0], ends))[np.concatenate(([0], last))].tolist()
                    groups += [written[i:j] for i, j in pairwise(stops)]
                    links = aligner.links[len(aligner.links) - last[-1] :]
                    totals = np.cumsum(np.stack((best[links], counts[links]), axis=1), axis=0)
                    totals = np.vstack((np.zeros((1, 2), np.int64), totals))[np.concatenate(([0], last))]
                    sums = np.concatenate((sums, np.hstack((sizes[:, 1:], np.diff(totals, axis=0)))))
                for at in aligner.find(cut):
                    n_a, n_b, n_links, n_best, count_sum = sums[at].sum(axis=0).tolist()
                    text = b"".join([groups[i] for i in at.tolist()])[:-1]
                    text = hashlib.sha256(text).hexdigest() if digest and text else text.decode()
                    rows.append((n_a, n_b, n_links, n_links, n_best, count_sum, text))
            yield pd.DataFrame(rows, columns=NAMES)

    kept = [c for c in documents.columns if c not in NAMES]
    aligned = documents.select(F.struct(*kept).alias("row"), alignment("text").alias("alignment"))
    return aligned.select("row.*", "alignment.*")


def aligned_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Align a byte-level and a sentencepiece tokenizer on all documents.

    One row per document: ``doc_id``, the numbers of ``align_tokenizers``, and the SHA-256 of its
    groups (nothing without tokens). ``tokenizers`` is the folder with both files, by default the
    one that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pair = TokenizerPair.read(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    documents = read_table(spark, tables, "documents", ["doc_id", "text"]).select("doc_id", "text")
    return _with_alignment(documents, pair, digest=True).drop("text").withColumnRenamed("groups", "groups_sha256")
