"""Line-first cleaning against a plain version, on texts made up for the tests."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chatcost.llm.cleaning import clean_documents, line_passes

PROSE = "\n".join(f"Sentence number {i} tells{i} of{i} day{i} at{i} the{i} old{i} harbour{i}, and{i} nothing{i}." for i in range(9))
MENU = "Home | News | Sport | Contact\n" * 3


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_version_and_verdicts_fit(spark):
    texts = [PROSE, None, "", " \n\t\x0b ", "a", "a b a b a b", "x x x x", "é ü ß 😀 $%\r\nsame\r\nsame\n", MENU + PROSE, PROSE + "\n" + "\n".join(f"Button {i}" for i in range(300)),
             " ".join(f"w{i % 90}" for i in range(500)) + ".", "long " * 200_000, PROSE]
    docs = spark.createDataFrame([(i % 12, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = clean_documents(docs).collect()
    assert len(got) == len(texts) and clean_documents(docs.limit(0)).count() == 0
    want = Counter((i % 12, *plain(t)) for i, t in enumerate(texts))
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == want
    assert sorted(r.doc_id for r in got if r.kept) == [0, 0, 8]
    assert {r.doc_id for r in got if r.base_failed} == {1, 2, 3, 4, 5, 6, 7, 10, 11}
    assert next(r.clean_text for r in got if r.doc_id == 8).startswith("Sentence number 0")


@pytest.mark.parametrize("line, passes", [
    ("He came home (late).", True), ("»Wirklich?«", True), ("Read more", False), ("Home » News » Today.", False), ("We use cookies to improve this site.", False),
    ("© 2024 Some Shop. All rights reserved.", False), ("a line of wrapped prose that goes on in the", True), ("#### $$$ %%% &&&!", False), ("", False), ("彼は家に帰った。", True)])
def test_lines(spark, line, passes):
    assert spark.createDataFrame([(line,)], "line string").select(line_passes(F.col("line"))).first()[0] == passes
