"""Test seed PII detection against reference regexes, plus bootstrapped identifier discovery.

All addresses, numbers and keys in this file are synthetic.
"""

import hashlib
import random
import re

from tastelab.frames import create_local_dataframe
from tastelab.llm import queries
from tastelab.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    mask_personal_data,
    extract_mentions,
)
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    generate_prose,
    read_table_rows,
)


def digits(text):
    return [int(char) for char in text if char in "0123456789"]


def is_card(text):
    luhn_terms = (
        sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits(text)))
    )
    return 16 <= len(digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}


def build_seed_report(doc_id, text):
    text = text if text and re.search("[0-9@]", text) else ""
    spans = {
        kind: [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text)
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
    }
    serialized_spans = ",".join(
        span for kind_spans in spans.values() for span in kind_spans
    )
    return (
        doc_id,
        *map(len, spans.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def find_identifier_texts(spark, rows, config=BootstrapConfig(), known=None):
    texts = dict(rows)
    detections = find_personal_data(documents(spark, rows), config, known).collect()
    return {
        texts[doc_id][span.start : span.end]
        for doc_id, spans in detections
        for span in spans
        if span.kind == "identifier"
    }


def test_report_matches_reference_regexes_on_sample(spark, small_dir):
    report_df = queries.personal_data_report(spark, small_dir)
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        report_df.drop("spans"), [build_seed_report(*row) for row in rows]
    )


def test_report_matches_reference_regexes_on_random_and_edge_case_texts(
    spark, folder_with, as_if_large
):
    rng = random.Random(2)
    parts = [
        *"@@..--++  ()_%\n😀é",
        "a",
        "b.c",
        "7",
        "255",
        "256",
        "0001",
        "1.2.3",
        "+49 30 ",
    ]
    parts += ["4111111111111111", "4111-1111 ", "1111 1111", "x@y.zz", "5550123"]
    rows = [
        (n, "".join(rng.choices(parts, k=60))) for n in range(400)
    ] + make_edge_case_documents()
    rows += [
        (7, "a@b.c_d@e.f"),
        (7, "a@b.c_d@e.f"),
        (None, "😀 10.0.0.1"),
        (8, "1 " * 50_000),
    ]
    rows += [(9, "me@" + "a." * 30_000 + "org"), (10, "ab@cd.ef 😀 " * 20_000)]
    report_df = queries.personal_data_report(
        spark, folder_with(documents=documents(spark, rows))
    )
    assert_rows_equal(
        report_df.drop("spans"), [build_seed_report(*row) for row in rows]
    )
    for row in report_df.collect():
        seed_spans = re.sub(",?identifier:[0-9]+:[0-9]+", "", row.spans)
        assert hashlib.sha256(seed_spans.encode()).hexdigest() == row.base_sha256


def test_seed_contexts_discover_identifiers_without_false_positives(spark, as_if_large):
    texts = [f"Please call me at +44 20 7946 0{n:03}" for n in range(30)]
    texts += [f"The town was founded on 19{n:02}-03-01" for n in range(30)]
    texts += ["call me at (020) 555 0199, or call me at home", "Listed: (020) 555 0199"]
    texts += ["founded on 10.0.0.1"] * 500
    assert find_identifier_texts(spark, list(enumerate(texts))) == {"(020) 555 0199"}


def test_bootstrapping_learns_new_patterns_from_discovered_values(spark):
    handles = [f"user{n:04}x" for n in range(20)]
    texts = [f"my login is name{n}@mail.example" for n in range(300)]
    texts += [
        f"{prefix} {handle}"
        for handle in handles
        for prefix in ("my login is", "signed,")
    ]
    rows = list(enumerate([*texts, "signed, zed99887"]))
    assert find_identifier_texts(spark, rows, BootstrapConfig(iterations=1)) == set(
        handles
    )
    assert find_identifier_texts(spark, rows) == {*handles, "zed99887"}


def test_bootstrapping_continues_when_scores_increase_without_new_values(spark):
    handles = [f"user{n:04}x" for n in range(20)]
    texts = [f"my login is name{n}@mail.example" for n in range(100)]
    texts += [
        f"{prefix} {handle}"
        for handle in handles
        for prefix in ("my login is", "signed,")
    ]
    rows = list(enumerate([*texts, "signed, zed99887"]))
    # The handle scores rise from 0.83 to 0.96, raising the "signed," pattern from 0.75 to 0.88.
    assert find_identifier_texts(spark, rows, BootstrapConfig(iterations=2)) == set(
        handles
    )
    assert find_identifier_texts(spark, rows) == {*handles, "zed99887"}


def test_known_identifiers_are_used_as_seeds(spark, as_if_large):
    customer_ids = [f"KD-{n:06}" for n in range(20)]
    rows = list(
        enumerate(
            [*(f"Your customer number {n}" for n in customer_ids), "Part no. XL-000001"]
        )
    )
    known_values = [*customer_ids[:18], customer_ids[0], None, "KD-999999"]
    known_df = create_local_dataframe(spark, zip(known_values), "value string")
    assert not find_identifier_texts(spark, rows)
    assert find_identifier_texts(spark, rows, known=known_df) == set(customer_ids)
    masked_df = mask_personal_data(documents(spark, rows), known=known_df).select(
        "text"
    )
    assert_rows_equal(
        masked_df, [("Your customer number [IDENTIFIER]",)] * 20 + [rows[-1][1:]]
    )


def test_masking_replaces_spans_and_preserves_other_data(spark, as_if_large):
    filler = generate_prose(3, 100) + " 😀\n"
    cases = [
        (1, "ann@mail.example", "[EMAIL]"),
        (1, "ann@mail.example", "[EMAIL]"),
        (
            None,
            f"{filler}10.1.2.3{filler}+1 (555) 010-9999.",
            f"{filler}[IP]{filler}[PHONE].",
        ),
        (
            2,
            "pay 4111 1111 1111 1111 to root@10.0.0.1 now",
            "pay [CARD] to [EMAIL] now",
        ),
        (3, "version 2.0, 300.1.1.1", "version 2.0, 300.1.1.1"),
        (4, "é a@b.cc " * 30_000, "é [EMAIL] " * 30_000),
    ]
    docs_df = documents(spark, [row[:2] for row in cases] + make_edge_case_documents())
    expected = [row[::2] for row in cases] + make_edge_case_documents()
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    assert_rows_equal(masked_df, [(*row, *CONFLICTING_COLUMNS) for row in expected])


def test_physical_plans_contain_no_python_udfs(spark):
    docs_df = documents(spark, [(1, "a@b.cc")])
    for df in (
        extract_mentions(docs_df),
        find_personal_data(docs_df),
        mask_personal_data(docs_df),
    ):
        assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))


def test_empty_input_returns_empty_output(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
    assert mask_personal_data(documents(spark, [])).isEmpty()
