"""Token alignment against a plain walk over both token lists, on small made-up texts."""

import collections
import hashlib
import os

import pytest
from tokenizers import Tokenizer

from farelens.llm.token_alignment import align_tokenizers, token_pair

TEXTS = ["The cheapest fare", "the  cheapest   fares", None, "", " ", "naïve café — 日本語 😀", "<|endoftext|> <s></s>", "ﬁne print", "a\n\nb\tc",
         "x" * 3000, "fare " * 2000, "The cheapest fare", "unbelievably 12345678 uncharacteristically", "▁odd", "tail "]


def walk(text, tokens, first):
    """Groups and links of one text, token by token."""
    a, b = first.encode(" " + text, add_special_tokens=False).ids, tokens.second.encode(text)
    left, right = [tokens.first_bytes[i] for i in a], [tokens.second_bytes[i] for i in b]
    if b"".join(left) != (" " + text).encode() or b"".join(right) != (" " + text).encode():
        return [], [], [], []
    groups, links, i, j, end_a, end_b = [([a[0]], [b[0]])], [(a[0], b[0])], 0, 0, len(left[0]), len(right[0])
    while i + 1 < len(a) or j + 1 < len(b):
        same = end_a == end_b
        step_a, step_b = end_a <= end_b, end_b <= end_a
        if same:
            groups.append(([], []))
        if step_a:
            i, end_a = i + 1, end_a + len(left[i + 1])
            groups[-1][0].append(a[i])
        if step_b:
            j, end_b = j + 1, end_b + len(right[j + 1])
            groups[-1][1].append(b[j])
        links.append((a[i], b[j]))
    return a, b, groups, links


@pytest.mark.parametrize("common_pairs", [0, 5, 1000])
def test_alignment_equals_a_walk_over_the_tokens(spark, common_pairs):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = [(i, text, 0, 0) for i, text in enumerate(TEXTS)]
    got = align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string, row int, pairs int"), *files, common_pairs).collect()
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    walked = [walk(text, token_pair(*files), first) if text else ([], [], [], []) for text in TEXTS]
    counts = collections.Counter(link for *_, links in walked for link in links)
    most = collections.defaultdict(int)
    for (_, second), times in counts.items():
        most[second] = max(most[second], times)
    assert len(got) == len(TEXTS)
    for row, (a, b, groups, links) in zip(sorted(got), walked, strict=True):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert tuple(row)[1:] == (len(a), len(b), len(groups), len(links), sum(counts[link] == most[link[1]] for link in links),
                                  sum(counts[link] for link in links), hashlib.sha256(written.encode()).hexdigest() if a else "")
    assert sum(not a for a, *_ in walked) < len(TEXTS) / 2


def test_an_empty_table(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []
