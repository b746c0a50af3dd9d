"""Token groups against a direct comparison of byte ranges."""

import os
from collections import Counter

import pytest

from reeltally.llm.token_alignment import TokenizerPair, align_documents


@pytest.fixture(scope="module")
def pair():
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return TokenizerPair.load(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


# Made up: scripts, control characters, special tokens as text, runs of spaces, a text without spaces.
TEXTS = [
    "hello world", "hello  hello\n\n tokenisation", "naïve 東京 🎉 café́", "a\x00b\tc\x1f d", "<|endoftext|> </s> <0x41>",
    "", None, " lead and trail ", "mark ▁ inside", "unbroken" * 5_000, "hello world",
]


def ranges(tokens):
    at, out = 0, []
    for i, token in tokens:
        out.append((i, at, at + len(token)))
        at += len(token)
    return out


def expected(pair, texts):
    """Groups and links from the byte ranges of both libraries' tokens."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    token = {i: t for t, i in pair.ranks.items()}
    all_links, rows = Counter(), []
    for text in texts:
        a = ranges([(i, token[i]) for i in library.encode(" " + text, add_special_tokens=False).ids]) if text else []
        b = ranges([(i, pair.pieces[i]) for i in pair.b.encode(text)]) if text else []
        if text and b"".join(pair.pieces[i] for i, _, _ in b) != (" " + text).encode():
            a = b = []
        links, first = [], 0
        for i, start, end in a:
            while first < len(b) and b[first][2] <= start:
                first += 1
            k = first
            while k < len(b) and b[k][1] < end:
                links.append((i, b[k][0]))
                k += 1
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [";".join("|".join(",".join(str(i) for i, s, e in side if lo <= s and e <= hi) for side in (a, b))
                           for lo, hi in zip([0, *cuts], cuts))] if len(a) < 1000 else [None]
        all_links.update(links)
        rows.append((len(a), len(b), len(cuts), links, groups[0]))
    most = Counter()
    for (_, y), n in all_links.items():
        most[y] = max(most[y], n)
    return [(a, b, g, len(l), sum(all_links[x] == most[x[1]] for x in l), sum(all_links[x] for x in l), w) for a, b, g, l, w in rows]


@pytest.mark.parametrize("held", [3, 500_000])
def test_groups_and_counts_equal_a_direct_comparison(spark, pair, held):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row string")
    got = sorted(align_documents(docs, pair, held=held).collect())
    for row, want in zip(got, expected(pair, TEXTS), strict=True):
        assert tuple(row)[1:7] == want[:6]
        assert want[6] is None or row["groups"] == want[6]


def test_no_documents(spark, pair):
    assert align_documents(spark.createDataFrame([], "doc_id long, text string"), pair).count() == 0
