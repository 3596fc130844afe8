from __future__ import annotations

import random
import re
from collections import Counter

from paystrata.llm.quality_rules import clean_lines
from tests.llm.brute_force import BASE_COLUMNS, compute_base_metrics, apply_line_rules
from tests.llm.corpora import (
    COLLIDING_WORDS,
    EDGE_CASE_DOCUMENTS,
    assert_clashing_columns_preserved,
    to_multiset,
    documents,
    records,
    with_clashing_columns,
    split_words,
)

PROSE = "The ferry left at dawn, and by noon we had passed three islands whose names nobody on board could tell us."


def test_base_metrics_match_brute_force_on_random_and_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "é# ", "a\n", "a\n", "\n", " \t", "<|>\r\n"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(80))))
        for doc_id in range(400)
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (400, " ".join(word for word in COLLIDING_WORDS for _ in range(8))),
    ]
    actual = records(clean_lines(with_clashing_columns(documents(spark, rows))))
    assert to_multiset(actual, *BASE_COLUMNS) == Counter(
        compute_base_metrics(*row) for row in rows
    )
    assert not any(row["kept"] and row["base_failed"] for row in actual)
    assert {
        row["doc_id"]: row["text"] for row in actual if row["doc_id"] in (9_001, 9_002)
    } == {9_001: None, 9_002: ""}
    assert_clashing_columns_preserved(actual)


def test_removes_failing_lines_and_rejects_documents_with_excessive_text_loss(spark):
    navigation = ["Home | News | About us | Contact", "Shop > Garden > Tools"]
    boilerplate = ["© 2024. All Rights Reserved.", "This site uses cookies."]
    punctuation = ["Read more", "BUY!! NOW!! CHEAP!!", "### best*** price$$$ here."]
    valid_lines = [
        PROSE,
        "",
        "“Is it far?”",
        "It cost $5!",
        "We waited. Then the long night came and nobody said one word",
    ]
    invalid_lines = navigation + boilerplate + punctuation
    rows = [
        (1, "\n".join(invalid_lines + valid_lines)),
        (2, "\n".join([*invalid_lines, PROSE])),
    ]
    cleaned, rejected = records(clean_lines(documents(spark, rows)).orderBy("doc_id"))
    assert (cleaned["text"], cleaned["kept"]) == ("\n".join(valid_lines), True)
    assert [
        cleaned[f"n_{rule}_lines"]
        for rule in ("navigation", "boilerplate", "punctuation")
    ] == [2, 2, 3]
    assert (rejected["text"], rejected["base_failed"], rejected["kept"]) == (
        PROSE,
        False,
        False,
    )
    assert rejected["lost_chars"] == len("".join(split_words(" ".join(invalid_lines))))


def test_line_and_document_filtering_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "word ",
        "été ",
        "end. ",
        "so?” ",
        ".\n",
        "\n",
        "| ",
        " > ",
        "#!",
        "Click HERE ",
    ]
    weights = [30, 5, 2, 1, 3, 2, 3, 1, 1, 0.5]
    texts = (
        "".join(rng.choices(fragments, weights, k=rng.randrange(120)))
        for _ in range(500)
    )
    rows = [
        (doc_id, re.sub("word", lambda match: f"w{match.start()}", text))
        for doc_id, text in enumerate(texts)
    ]
    actual = records(clean_lines(documents(spark, rows)))
    assert to_multiset(actual, "doc_id", "text", "kept") == Counter(
        (doc_id, *apply_line_rules(text)) for doc_id, text in rows
    )
    assert 100 < sum(row["kept"] for row in actual) < 400


def test_handles_empty_input(spark):
    assert clean_lines(documents(spark, [])).collect() == []
