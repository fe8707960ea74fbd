"""Repeated passages against a plain Python version, on made-up lines."""

import random

from farelens.llm.repeated_lines import drop_repeated_passages


def test_later_passages_go_and_first_ones_stay(spark):
    pick = random.Random(4)
    passages = [[f"passage {p} line {i}" for i in range(5)] for p in range(4)]
    texts = ["\n".join(sum((pick.choice([[f"own {d} {k}"], [""], pick.choice(passages)]) for k in range(6)), [])) for d in range(40)]
    texts += [None, "", "a\nb", "\n\n\n\n", "same\n" * 9, texts[0]]
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(None, texts[1], 1)]
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, row long")).collect()

    seen, want = set(), {}
    for doc_id, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        later = set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            if any(line.strip() for line in window):
                if window in seen:
                    later.update(range(i, i + 3))
                seen.add(window)
        want[doc_id] = (lines, later)
    for row in got:
        lines, gone = want[row.doc_id]
        text = dict((r[0], r[1]) for r in rows)[row.doc_id]
        assert (row.n_lines, row.n_removed) == (len(lines), len(gone))
        assert row.text == (None if text is None else "\n".join(line for i, line in enumerate(lines) if i not in gone))
    assert len(got) == len(rows)


def test_long_lines_and_short_texts_count_alone(spark):
    long, short = " ".join(f"w{i}" for i in range(51)), " ".join(f"w{i}" for i in range(50))
    texts = [f"a\n{long}\nb\n{short}", f"c\n{long}\nd\n{short}", long, f"{long}\ne", "one line", "one line", "two\nlines", "two\nlines", "two", " ", " "]
    got = drop_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [row.text for row in sorted(got)] == [texts[0], f"c\nd\n{short}", "", "e", "one line", "", "two\nlines", "", "two", " ", " "]


def test_a_shared_passage_goes_from_a_text_that_has_later_copies(spark):
    copied = "x\np\nq\nr\ny"
    docs = spark.createDataFrame([(0, "a\np\nq\nr\nb"), (1, copied), (2, copied)], "doc_id long, text string")
    assert [row.text for row in sorted(drop_repeated_passages(docs).collect())] == ["a\np\nq\nr\nb", "x\ny", ""]


def test_many_repeated_lines_take_time_in_proportion(spark):
    long = "\n".join(f"line {i}" for i in range(100_000))
    docs = spark.createDataFrame([(1, long), (2, long), (3, f"own\n{long}")], "doc_id long, text string")
    assert [row.text for row in sorted(drop_repeated_passages(docs).collect())] == [long, "", "own"]
