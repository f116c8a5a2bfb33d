"""Tests for PII sanitisation. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tellerwatch.llm import personal_data, queries
from tellerwatch.llm.joins import stage
from tellerwatch.llm.personal_data import SanitiseSettings, sanitise
from tests.llm.corpora import (
    row_counts,
    document,
    documents,
    make_documents,
    edge_case_rows,
    write_documents,
)
from tests.llm.span_reports import expected_report, generate_random_texts

REPORT_COLUMNS = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"]


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match):
    reversed_digits = extract_digits(match)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def test_base_spans_match_reference_regexes(spark, tmp_path, given_rows):
    fragments = [
        "a@b.c",
        "@",
        ".",
        "_",
        " ",
        "-",
        "+",
        "😀",
        "é",
        "\n",
        "255",
        "256",
        "0",
        "000",
        "1.2.",
        "3.4",
        "(",
        ")",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111-1111-",
        "+1 (555) 010-9999",
        "0000000",
        "x",
    ]
    rows = [
        *make_documents(generate_random_texts(fragments, 2_000), 10_000),
        *edge_case_rows(),
        *given_rows,
    ]
    report = queries.personal_data_sanitisation(spark, write_documents(tmp_path, rows))
    assert row_counts(report, *REPORT_COLUMNS) == expected_report(rows, RULES)
    assert report.where(
        "n_email + n_ip + n_card + n_phone = 0 AND spans != ''"
    ).isEmpty()


def test_pathological_inputs_run_in_linear_time_without_stack_overflow(spark, tmp_path):
    texts = [
        "a" * 10**6 + " @",
        "1" * 10**6,
        "1 " * 10**5,
        "a@b" + ".c" * 10**5,
        "é 10.0.0.1 " * 30_000,
    ]
    report = queries.personal_data_sanitisation(
        spark, write_documents(tmp_path, make_documents(texts))
    )
    assert sorted(row_counts(report, *REPORT_COLUMNS[:3])) == [
        (0, 0, 0),
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 0),
        (4, 0, 30_000),
    ]


def test_identifying_terms_are_generalised_or_removed(spark, as_if_large):
    identifying_texts = [
        f"{prefix} é Quillon of Zyxby in Oz at ada@mail.example, the ada"
        for prefix in ("Ask", "See", "Tell")
    ]
    duplicates = ["Vexmoor has 10.0.0.1 and +1 (555) 010-9999"] * 5
    clean_texts = [f"the quiet é one of {n} in town at last" for n in range(200)]
    overlapping = "call +41111111111111.1.1.1@mail.example now"
    rows = [
        *make_documents(
            [
                *identifying_texts,
                *duplicates,
                overlapping,
                "Quillon alone",
                *clean_texts,
            ]
        ),
        document(0, identifying_texts[0]),
    ]
    result = sanitise(documents(spark, rows)).collect()

    texts = {(row.doc_id, row.text) for row in result}
    assert (len(result), len(texts)) == (len(rows), len(rows) - 1)
    assert [text for _, text in sorted(texts)] == [
        *(
            f"{prefix} é qui* of [REMOVED] in [REMOVED] at [EMAIL], the [REMOVED]"
            for prefix in ("Ask", "See", "Tell")
        ),
        *["[REMOVED] [REMOVED] [IP] [REMOVED] [PHONE]"] * 5,
        "[REMOVED] [EMAIL] [REMOVED]",
        "Quillon alone",
        *clean_texts,
    ]
    assert next(list(map(tuple, row.spans)) for row in result if row.doc_id == 0) == [
        ("generalised", 6, 13),
        ("removed", 17, 22),
        ("removed", 26, 28),
        ("email", 32, 48),
        ("removed", 54, 57),
    ]


def test_masks_name_near_address_seen_in_one_distinct_text(spark):
    clean_texts = [f"the quiet one of {n} is at home" for n in range(200)]
    texts = [
        "Quillon is at ada@mail.example",
        *["Vexmoor\nis at 10.0.0.1"] * 50,
        *clean_texts,
    ]
    result = sanitise(documents(spark, make_documents(texts)))
    masked = ["qui* is at [EMAIL]", *["[REMOVED]\nis at [IP]"] * 50]
    assert [text for _, text in sorted(row_counts(result, "doc_id", "text"))] == [
        *masked,
        *clean_texts,
    ]


def test_masked_terms_match_brute_force(spark):
    rng = random.Random(2)
    lines = [[f"w{int(rng.paretovariate(0.4))}" for _ in range(6)] for _ in range(300)]
    for line in lines[:120]:
        for entity_id in (int(rng.paretovariate(0.5)) for _ in range(2)):
            line += [
                f"box{entity_id}@mail.example",
                f"name{entity_id}x{rng.randrange(2)}",
            ]
    lines += lines[:10] * 3
    inverted_index = defaultdict(set)
    for doc_id, line in enumerate(lines):
        for word in line:
            inverted_index[word].add(doc_id)

    def compute_disclosure(term, entity):
        shared_ids = inverted_index[term] & inverted_index[entity]
        pair_count, entity_count = (
            len({tuple(lines[doc_id]) for doc_id in ids})
            for ids in (shared_ids, inverted_index[entity])
        )
        p_entity_given_term = (
            len(shared_ids)
            / len(inverted_index[term])
            * (pair_count + pair_count / entity_count)
            / (pair_count + 1)
        )
        return 1 + math.log(p_entity_given_term) / math.log(
            len(lines) / len(inverted_index[entity])
        )

    def mask_word(word, line):
        if "@" in word:
            return "[EMAIL]"
        return (
            "[REMOVED]"
            if any(
                compute_disclosure(word, other) >= 0.9 for other in line if "@" in other
            )
            else word
        )

    removal_only_settings = SanitiseSettings(
        generalise=lambda term: F.lit(None).cast("string")
    )
    result = sanitise(
        documents(spark, make_documents([" ".join(line) for line in lines])),
        removal_only_settings,
    )
    expected = [" ".join(mask_word(word, line) for word in line) for line in lines]
    assert [
        text for _, text in sorted(row_counts(result, "doc_id", "text"))
    ] == expected


def test_near_duplicate_directories_avoid_cross_join_of_names_and_addresses(spark):
    num_entries = 10_000
    directory = " ".join(f"name{n} at box{n}@mail.example" for n in range(num_entries))
    clean_texts = [f"the name of {n} at last" for n in range(200)]
    result = sanitise(
        documents(spark, make_documents([directory, f"the {directory}", *clean_texts]))
    )
    masked = " ".join(["nam* at [EMAIL]"] * num_entries)
    assert [text for _, text in sorted(row_counts(result, "doc_id", "text"))] == [
        masked,
        f"the {masked}",
        *clean_texts,
    ]


def test_staged_rows_scale_linearly_for_directory_with_per_entry_pages(
    spark, monkeypatch
):
    entries = [f"name{n} at box{n}@mail.example" for n in range(20_000)]
    staged_counts = []

    def stage_and_count(df):
        staged_df = stage(df)
        staged_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(personal_data, "stage", stage_and_count)
    result = sanitise(documents(spark, make_documents(["\n".join(entries), *entries])))
    assert result.where("text = 'nam* at [EMAIL]'").count() == len(entries)
    assert max(staged_counts) < 40 * len(entries)


def test_masks_every_name_occurrence_and_keeps_distant_rare_words(spark):
    def make_page(n):
        filler = "the quiet öne is at home " * 5
        return f"Person{n} rare{n} {filler} ask Person{n} {filler[: n % 3 * 25]}at box{n}@mail.example {filler} odd{n}"

    result = sanitise(documents(spark, make_documents(map(make_page, range(60)))))
    expected = [
        make_page(n)
        .replace(f"Person{n}", "per*")
        .replace(f"box{n}@mail.example", "[EMAIL]")
        for n in range(60)
    ]
    assert [
        text for _, text in sorted(row_counts(result, "doc_id", "text"))
    ] == expected


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert (
        queries.personal_data_sanitisation(
            spark, write_documents(tmp_path, [])
        ).collect()
        == []
    )
