"""Tests for the secret scanner against reference regex and entropy implementations in Python.

All credentials in this module are fake.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from hashlib import sha256
from math import log2

import pytest
from pyspark.sql.functions import col, lit

from airshed.llm import queries
from airshed.llm.secrets import CHARACTER_CLASSES, SecretScanner, max_window_entropy
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    sort_by_first_column,
)

RANDOM_KEY = "q7Zp2Xk9LmW4vB8nR3tY6cH1sD5fG0jA"
ACCESS_KEY = "AKIA" + "MADEUP0123TEST45"
HEX_KEY = "9f3a7c1e5b8d2046" * 2

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]


def reference_pattern_spans(text):
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(spans)]


def scan_texts(spark, texts, scanner=SecretScanner()):
    rows = sorted(scanner.scan(make_documents_df(spark, enumerate(texts))).collect())
    return [
        [(s.kind, text[s.start : s.end]) for s in row.spans]
        for row, text in zip(rows, texts)
    ]


def test_pattern_findings_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"=: \"'\n🙂é",
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "abc",
        "abcdef12",
        "AKIA",
    ]
    fragments += [
        ACCESS_KEY,
        ACCESS_KEY[:-1],
        HEX_KEY,
        HEX_KEY[:23],
        RANDOM_KEY,
        "password=",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    rows = make_edge_case_rows(
        [*texts, "token=token: abcdefg", f"🙂 secret={HEX_KEY} " * 3000]
    )
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = sort_by_first_column(
        queries.secret_findings(spark, str(tmp_path)).collect()
    )
    assert len(actual) == len(rows)
    for (doc_id, *counts, digest, spans), (expected_id, text) in zip(
        actual, sort_by_first_column(rows)
    ):
        expected = reference_pattern_spans(text)
        assert doc_id == expected_id
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind, *_ in SECRET_PATTERNS
        ]
        assert digest == sha256(",".join(expected).encode()).hexdigest()
        assert [
            s for s in spans.split(",") if s and not s.startswith("entropy")
        ] == expected


@pytest.mark.parametrize("chars", CHARACTER_CLASSES)
def test_max_window_entropy_matches_brute_force(spark, chars):
    def entropy(window):
        return -sum(
            n / len(window) * log2(n / len(window)) for n in Counter(window).values()
        )

    rng = random.Random(0)
    alphabets = [chars.alphabet[: rng.randint(1, 64)] for _ in range(60)]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(15, 120))) for alphabet in alphabets
    ]
    entropy_df = make_documents_df(spark, enumerate(texts)).select(
        "text", max_window_entropy(col("text"), chars)
    )
    for text, max_entropy in entropy_df.collect():
        windows = [
            text[i : i + chars.window] for i in range(len(text) - chars.window + 1)
        ]
        assert max_entropy == pytest.approx(
            max(map(entropy, windows), default=None), abs=1e-6
        )


def test_high_entropy_strings_are_flagged_unless_already_matched_or_allow_listed(spark):
    embedded_key = "z" * 200 + RANDOM_KEY + "z" * 200
    non_secrets = [
        "3f2b8c1e-9a47-4d06-b5e3-7c81f0a2d964",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "org/wiki/Sphinx_of_black_quartz-2019",
        string.ascii_letters,
        f"{RANDOM_KEY}EXAMPLE",
        "Z9" * 40,
    ]
    texts = [f"é {RANDOM_KEY}.", embedded_key, HEX_KEY.upper(), f"token: {RANDOM_KEY}"]
    texts.append(" ".join(non_secrets))
    assert scan_texts(spark, texts) == [
        [("entropy", RANDOM_KEY)],
        [("entropy", embedded_key)],
        [("entropy", HEX_KEY.upper())],
        [("assign", texts[3])],
        [],
    ]
    assert len(scan_texts(spark, texts[-1:], SecretScanner(allow_list=()))[0]) >= 4


def test_allow_list_does_not_suppress_pattern_matches(spark):
    findings = scan_texts(
        spark, [f"{ACCESS_KEY} {RANDOM_KEY}"], SecretScanner(allow_list=["."])
    )
    assert findings == [[("access", ACCESS_KEY)]]


def test_long_string_is_fully_scanned(spark):
    long_text = "Ab-cde/" * 8000 + RANDOM_KEY
    assert scan_texts(spark, [long_text, "abc-" * 30_000]) == [
        [("entropy", long_text)],
        [],
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        f"🙂 token={HEX_KEY} and\n{ACCESS_KEY}!",
        RANDOM_KEY,
        "clean  text",
        "",
        None,
    ]
    docs_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "n_chars", lit(-1).cast("bigint")
    )
    redacted_df = SecretScanner().redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert [(row.text, row.n_chars) for row in sorted(redacted_df.collect())] == [
        ("🙂 [SECRET] and\n[SECRET]!", 24),
        ("[SECRET]", 8),
        ("clean  text", 11),
        ("", 0),
        (None, -1),
    ]


def test_scan_plan_has_no_python_udf_or_shuffle(spark, small_dir, capsys):
    queries.secret_findings(spark, small_dir).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
