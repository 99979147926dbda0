"""Token alignment against whole texts encoded at once and plain counting."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from staffcast.llm.perfect_hash import PerfectHash
from staffcast.llm.token_alignment import TokenizerPair, align_tokenizers, aligned_documents


@pytest.fixture(scope="module")
def pair():
    folder = os.environ["TOKENIZER_DIR"]
    return TokenizerPair.read(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def _texts() -> list[str | None]:
    """Made-up texts with odd white space, control characters, special strings and many alphabets."""
    rng = random.Random(3)
    parts = ["the", "Überraschung", "naïve", "x" * 300, "<s>", "</s>", "<|endoftext|>", "<0x41>", "'s", "it's", "12,5",
             "\n", "\n\n", "\t", "  ", "   ", " ", " ", "\x1c", "\x85", "日本語", "🙂", "á", "!!", "$$$", "|", "-", ""]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(300)]
    texts += ["".join(rng.choices(parts, k=rng.randrange(1, 20))) for _ in range(200)]
    return [*texts, None, "", " ", "\n", "  word", "word ", "a▁b", "one ▁ two", "y" * 50_000, "same text", "same text"]


def _plain(texts: list[str | None], pair: TokenizerPair) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_str(pair.first), SentencePieceProcessor(model_proto=pair.second)
    a_model.encode_special_tokens = True
    first, second = pair.first_bytes(), pair.second_bytes()
    counts, linked = Counter(), []
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        data = (" " + text).encode() if text else b""
        if b"".join(first[i] for i in a) != data or b"".join(second[i] for i in b) != data:
            a = b = []
        ends_a = np.cumsum([len(first[i]) for i in a]).tolist()
        ends_b = np.cumsum([len(second[i]) for i in b]).tolist()
        shared = sorted(set(ends_a) & set(ends_b))
        links = [(a[ends_a.index(end)], b[ends_b.index(end)]) for end in shared]
        groups = []
        for start, end in zip([0, *shared], shared):
            in_a = [str(i) for i, e in zip(a, ends_a, strict=True) if start < e <= end]
            in_b = [str(i) for i, e in zip(b, ends_b, strict=True) if start < e <= end]
            groups.append(",".join(in_a) + "|" + ",".join(in_b))
        counts.update(links)
        linked.append((len(a), len(b), links, ";".join(groups)))
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [
        (n_a, n_b, len(links), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), groups)
        for n_a, n_b, links, groups in linked
    ]


def test_alignment_matches_whole_texts(spark, pair):
    texts = [t for t in _texts() if len(t or "") < 50_000]
    rows = [(None if i == 7 else i, t, -1) for i, t in enumerate(texts)]
    found = align_tokenizers(spark.createDataFrame(rows, "place int, text string, n_a int").repartition(3), pair)
    expected = dict(zip([r[0] for r in rows], _plain(texts, pair), strict=True))
    assert {r["place"]: tuple(r)[2:] for r in found.collect()} == expected


def test_long_words_and_empty_tables(spark, pair):
    schema = "doc_id bigint, text string"
    row = align_tokenizers(spark.createDataFrame([(1, "y" * 50_000)], schema), pair).first()
    assert row["n_a"] > 0 and row["n_groups"] == row["n_links"] > 0
    assert align_tokenizers(spark.createDataFrame([], schema), pair).count() == 0


def test_job_returns_one_row_for_each_document(spark, odd):
    found = aligned_documents(spark, odd)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = found.collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert all(len(r["groups_sha256"]) == (64 if r["n_a"] else 0) for r in rows)


def test_perfect_hash_numbers_without_gaps():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    index = PerfectHash(np.concatenate((keys, keys)))
    assert sorted(index.numbers(keys)) == list(range(len(np.unique(keys))))
    assert len(PerfectHash(keys[:0])) == 0
    with pytest.raises(KeyError):
        index.numbers(np.array([1 << 63], np.uint64))
