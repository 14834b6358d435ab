"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import re
from random import Random

import numpy as np
import pytest

from auditcast.llm import jobs
from auditcast.llm.personal_data import (
    estimate_reliabilities,
    fit_personal_data_model,
    redact_personal_data,
)
from auditcast.llm.personal_labelers import FINDERS, LABELER_PRIORS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    format_spans,
    documents,
    evaluate_column,
    write_corpus,
)
from tests.support import load


def digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}
FRAGMENTS = [
    *"@.-+ (7é😀\n",
    "a@b.c",
    "10.0.0.1",
    "256",
    "0001",
    "4111 1111 1111 1111",
    "+1 (555) 010-0199",
    "555010",
]
PII_EXAMPLES = {
    "write to ann [at] example [dot] org today": (
        "email",
        "ann [at] example [dot] org",
    ),
    "she said (555) 010-0199 was best": ("phone", "(555) 010-0199"),
    "call me on 5550100199": ("phone", "5550100199"),
    "with 123-45-6789 on file": ("ssn", "123-45-6789"),
    "pay DE89 3704 0044 0532 0130 00 now": ("iban", "DE89 3704 0044 0532 0130 00"),
    "was born on 1984-03-17.": ("birthdate", "1984-03-17"),
    "lives at 12 Maple Street, upstairs": ("address", "12 Maple Street"),
    "we met Jane Doe there": ("name", "Jane Doe"),
    "ask Dr. Quillfeather about it": ("name", "Quillfeather"),
}
NON_PII_TEXTS = [
    "released on 2021-05-04 as order 555-010-0199",
    "the New York Times and the General Public License",
    "it counted 5550100199 grains, 4111111111111112 drops and 999.1.1.1 more",
    "code 000-12-3456 or DE00 3704 0044 0532 0130 00",
    "Quiet Mornings are rare",
]


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_personal_data_model(
        documents(
            spark,
            [*load(small_dir, "documents").text, *PII_EXAMPLES, *NON_PII_TEXTS, None],
        )
    )


def test_base_spans_match_reference_rules_with_no_extra_spans_in_clean_text(
    spark, small_dir, tmp_path, capsys
):
    rng = Random(0)
    corpus = load(small_dir, "documents").text.tolist()
    texts = [
        *corpus,
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=25)) for _ in range(400)),
    ]
    report_df = jobs.personal_data_report(
        spark, write_corpus(tmp_path, documents=[*enumerate(texts), (0, texts[0])])
    )
    rows = report_df.collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        expected = find_reference_spans(texts[row.doc_id] or "")
        assert (
            row.base_sha256
            == hashlib.sha256(format_spans(expected).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_RULES
        ]
        assert set(format_spans(expected).split(",")) - {""} <= set(
            row.spans.split(",")
        )
        assert row.doc_id >= len(corpus) or row.spans == format_spans(expected)
    report_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Exchange|ExistingRDD", capsys.readouterr().out
    )


def test_classifier_detects_pii_without_false_positives(spark, model):
    texts = [*PII_EXAMPLES, *NON_PII_TEXTS]
    spans_per_text = evaluate_column(spark, texts, model.spans("text"))
    actual = [
        [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in zip(texts, spans_per_text)
    ]
    assert actual == [[span] for span in PII_EXAMPLES.values()] + [[]] * len(
        NON_PII_TEXTS
    )


def test_handles_long_inputs_and_many_matches(spark, model):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 100_000,
        "x@" + "b." * 100_000 + "c",
        "a@b.co " * 10_000,
    ]
    spans_per_text = evaluate_column(spark, texts, model.spans("text"))
    assert (
        list(map(len, spans_per_text)) == [0, 0, 0, 1, 10_000]
        and spans_per_text[-1][-1].end == 69_999
    )


def test_redaction_replaces_spans_and_merges_overlaps(spark, model):
    texts = [
        "😀 a@b.co, é +4111 1111 1111 11 or x1.2.3.4@c.de.",
        "Jane Doe",
        "nothing",
        "",
        None,
    ]
    docs_df = documents(spark, texts)
    redacted_df = redact_personal_data(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.collect()] == [
        "😀 [EMAIL], é [PHONE] or [EMAIL].",
        "[NAME]",
        *texts[2:],
    ]


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (40_000, 1))
    votes = (
        labels
        * np.where(rng.random((40_000, 4)) < true_reliabilities, 1, -1)
        * (rng.random((40_000, 4)) < 0.7)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts, np.full(4, 0.8)) == pytest.approx(
        true_reliabilities, abs=0.02
    )


def test_conflicting_labeler_is_downweighted(spark, model):
    conflict_model = fit_personal_data_model(
        documents(spark, ["invoice 4111111111111112"] * 200)
    )
    index = [finder.kind for finder in FINDERS].index("card"), list(
        LABELER_PRIORS
    ).index("gazetteer")
    assert conflict_model.reliabilities[index] < 0.6 < model.reliabilities[index]
    assert conflict_model.weights[index] < model.weights[index]
