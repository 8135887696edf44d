"""Line-first cleaning against a direct count, and its verdicts on small made-up texts."""

import random
import re

from tributary.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
GOOD = "\n".join(" ".join(f"word{(17 * i * i + 5 * j) % 997}" for j in range(12)) + "." for i in range(12))


def counted(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = text.split("\n")
    repeats = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(inside)


def test_measures_match_direct_counts(spark):
    rng = random.Random(3)
    parts = ["a", "b", "é", " ", "\n", "\t", "\x0b", " ", "\x85", "\x1c", "a b c", "|", "#", "a b\n", "\U0001f600"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)] + [None, "", GOOD]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    rows = quality.quality_report(df).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == counted(texts[r.doc_id] or ""), repr(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_failing_lines_go_and_clean_text_stays(spark):
    noise = "Home | About | News | Contact\nLicensed under the Apache License, Version 2.0.\nwow### such&&& text%%%"
    junk = "\n".join(f"w{i}a### w{i}b&&& w{i}c%%% w{i}d$$$" for i in range(30))
    df = spark.createDataFrame([(1, GOOD), (2, GOOD + "\n" + noise), (3, junk), (4, None), (5, "short")],
                               "doc_id long, text string")
    assert {r.doc_id: r.text for r in quality.keep_good(df).collect()} == {1: GOOD, 2: GOOD}


def test_mentions_in_long_lines_stay(spark):
    """One long line, and a line for each paragraph, that mention what notices are about."""
    one_line = GOOD.replace("\n", " ").replace("word5 ", "our privacy policy and © ", 1) + " Read the terms of use."
    paragraphs = "\n".join(" ".join(f"p{i}w{j}" for j in range(20)) + " the privacy policy " +
                           " ".join(f"p{i}v{j}" for j in range(20)) for i in range(4))
    df = spark.createDataFrame([(1, one_line), (2, paragraphs)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in quality.keep_good(df).collect()} == {1: one_line, 2: paragraphs}


def test_notices_of_any_length_go():
    for line in (
            "© 2020 Example Ltd", "This work is licensed under the GNU General Public License, version 3.",
            "We use cookies to improve your experience on our website. By browsing it, you agree to our use of cookies.",
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
            "Copyright (c) 2020 The Authors. All rights reserved. Use of this source code is governed by a BSD-style "
            "license that can be found in the LICENSE file.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without '
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:"):
        assert quality.failed_rule(line) == "boilerplate", line


def test_headings_and_code_are_no_symbols():
    for line in ("## Results", "# A", "### B ###", "* one", "> yes", "> > no", "**Results**", "*p = &x;", "a = b * c",
                 "if (a < b && c > d) {", "#include <vector>", "#endif", "return a * b", "vector<int> v;"):
        assert quality.failed_rule(line) is None, line
    for line in ("wow### such&&& text%%%", "a$$$ b.", "* * *", "<b>bold</b>", "&nbsp;&lt;p;", "## a### b&&&", "Us | Blog"):
        assert quality.failed_rule(line) == "symbols", line


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert quality.quality_report(empty).count() == 0
    assert quality.keep_good(empty).count() == 0
