"""Secret scanning tests. All keys and passwords are synthetic."""

import base64
import hashlib
import math
import random
import re
from collections import Counter

import pytest

from rowtide.llm import queries
from rowtide.llm.secret_scan import SecretRules, max_window_entropy, scan_secrets
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCS,
    documents,
    write_tables,
    sample,
    table,
)

RANDOM_BYTES = hashlib.sha256(b"made up").digest()
BASE64 = base64.b64encode(RANDOM_BYTES[:30]).decode()
BASE32 = base64.b32encode(RANDOM_BYTES[:20]).decode()
HEX = RANDOM_BYTES.hex().upper()
BENIGN_TEXTS = [
    "3f2b8c1e-9a7d-4e60-b5c4-0d1f6a8e7b92",
    f"commit {HEX}",
    f"data:image/png;base64,{BASE64}",
    f"{BASE64}EXAMPLE",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "quickBrownFoxJumpsOverTheLazyDog",
    "blog/2024/why-quick-Brown-foxes-jump_v2",
]


def reference_matches(text: str) -> list[str]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
    ]
    rules.append(("hex", "[0-9a-f]+", 0, 24))
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def entropy_matches(
    texts: list[str], rules: SecretRules = SecretRules()
) -> list[list[str]]:
    rows = scan_secrets(documents(enumerate(texts)), rules).orderBy("doc_id").collect()
    return [
        [text[start:end] for start, end, kind in row.findings if kind == "entropy"]
        for text, row in zip(texts, rows)
    ]


def test_query_matches_reference_regex_scan(spark, corpus_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_KEY",
        "passwd",
        "toKen",
        "ſecret",
        *"=:=\"'  \n😀é-",
        "AKIA",
        "abc",
    ]
    fragments += ["0123456789ab", "ZYXW0123", BASE64]
    synthetic_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    synthetic_texts += [
        f"AKIA{'A' * n} {'f' * (n + 8)} token={'z' * (n - 10)}" for n in (15, 16)
    ]
    rows = sample(corpus_dir, "documents", "doc_id", "text")
    rows += [*enumerate(synthetic_texts, 10**9), *EDGE_CASE_DOCS]
    findings_df = queries.secret_findings(
        spark, write_tables(tmp_path, documents=table(rows, DOCUMENT_SCHEMA))
    )

    def summarize_findings(doc_id: int | None, spans: list[str]) -> tuple:
        counts = (
            sum(s.startswith(kind) for s in spans)
            for kind in ("assign", "access", "hex")
        )
        return doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()

    assert findings_df.columns == [
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    ]
    actual = findings_df.collect()
    expected = Counter(
        summarize_findings(doc_id, reference_matches(text or ""))
        for doc_id, text in rows
    )
    assert Counter(row[:5] for row in actual) == expected
    for row in actual:
        regex_spans = re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans)
        assert row[:5] == summarize_findings(row.doc_id, regex_spans)


def test_detects_high_entropy_strings_in_each_charset_despite_padding():
    padded = "a" * 500 + BASE64
    texts = [f"😀 {BASE64}. {BASE32}, {HEX}", padded, f"{'_' * 30}{HEX}{'_' * 30}"]
    assert entropy_matches(texts) == [[BASE64, BASE32, HEX], [padded], [HEX]]


def test_entropy_scan_ignores_words_numbers_and_repeated_patterns():
    texts = [
        "pneumonoultramicroscopicsilicovolcanoconiosis",
        str(7**60),
        "aB3" * 30,
        "A1" * 30,
    ]
    assert not any(entropy_matches(texts))


def test_allowlist_suppresses_false_positives():
    assert not any(entropy_matches(BENIGN_TEXTS))
    assert all(
        entropy_matches(
            BENIGN_TEXTS, SecretRules(allowed_values=(), allowed_contexts=())
        )
    )


def test_entropy_scan_has_high_recall_on_random_keys():
    rng = random.Random(0)
    keys = [base64.urlsafe_b64encode(rng.randbytes(24)).decode() for _ in range(500)]
    assert sum(map(bool, entropy_matches(keys))) >= 490


def test_handles_very_long_candidates_and_empty_input():
    texts = ["ab-" * 100_000 + "!", "aBc" * 100_000 + "+", BASE64 * 5_000]
    assert list(map(len, entropy_matches(texts))) == [0, 0, 1]
    assert scan_secrets(documents([])).collect() == []


@pytest.mark.parametrize("window", [1, 5, 20])
def test_sliding_window_entropy_matches_brute_force(window):
    def entropy(chunk: bytes) -> float:
        return -sum(n / window * math.log2(n / window) for n in Counter(chunk).values())

    rng = random.Random(window)
    for size in (window, window + 1, 300):
        data = bytes(rng.choices(b"aaaabbcdefgh", k=size))
        expected = max(entropy(data[i : i + window]) for i in range(size - window + 1))
        assert max_window_entropy(data, window) == pytest.approx(expected)
