"""Test credential detection and linking. All keys, passwords and hosts are fake."""

import random
from itertools import compress

from tellerwatch.llm import queries
from tellerwatch.llm.credentials import find_credentials
from tests.llm.corpora import (
    row_counts,
    documents,
    make_documents,
    edge_case_rows,
    write_documents,
)
from tests.llm.span_reports import expected_report, generate_random_texts

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET = "madeUp0/madeUp1+madeUp2madeUp3"

RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
}

EXPECTED_FINDINGS = {
    "pwd=abc": [],
    f"{FAKE_SECRET} and pwd=abc": [],
    "user=ada host=db.example https://example.org/a 10.0.0.1": [],
    "token: abcdefgh": [("assign", "token: abcdefgh")],
    f"😀 {FAKE_ACCESS_KEY}\n{FAKE_SECRET}": [
        ("access", FAKE_ACCESS_KEY),
        ("opaque", FAKE_SECRET),
    ],
    f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY)],
    "[one]\nuser=ada\n[two]\npwd=abc\n": [],
    f"user=ada{' ' * 40}pwd=abc": [("user", "user=ada"), ("password", "pwd=abc")],
    f"user=ada{' ' * 41}pwd=abc": [],
    "10.0.0.1 or 10.0.0.256 secret='abcdefgh'": [
        ("address", "10.0.0.1"),
        ("assign", "secret='abcdefgh"),
    ],
    "sql://ada:pw1@db.example:5432/x": [
        ("url_user", "ada"),
        ("url_password", "pw1"),
        ("url_host", "db.example:5432"),
    ],
}


def test_base_spans_match_reference_regexes(spark, tmp_path, given_rows):
    fragments = [
        "token",
        "PassWord",
        "API_key",
        "apikey",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "abcd",
        "efg",
        "\n",
        "😀",
    ]
    fragments += [
        "AKIA",
        "ABCDEF",
        "0123456789abcdef",
        "0123456789abcde",
        "secret = ",
        "passwd:",
    ]
    texts = [
        *generate_random_texts(fragments, 2_000),
        "a" * 10**6,
        "token" + " " * 10**6 + ":",
    ]
    rows = [*make_documents(texts, 10_000), *edge_case_rows(), *given_rows]
    report_df = queries.credential_scan(spark, write_documents(tmp_path, rows))
    assert row_counts(
        report_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
    ) == expected_report(rows, RULES)
    assert report_df.where(
        "doc_id < 10000 AND n_assign + n_access + n_hex = 0 AND spans != ''"
    ).isEmpty()


def test_weak_matches_require_nearby_complementary_part(spark, as_if_large):
    texts = list(EXPECTED_FINDINGS)
    result = find_credentials(
        documents(spark, make_documents(texts) * 2), reach=40
    ).collect()
    assert len(result) == 2 * len(texts)
    for row in result:
        text = texts[row.doc_id]
        assert [
            (kind, text[start:end]) for kind, start, end in row.spans
        ] == EXPECTED_FINDINGS[text]


def test_links_each_secret_to_nearest_parts_in_long_scope(spark):
    text = "".join(
        f"user=u{n} pwd=p{n} host=h{n} and so on and so forth\n" for n in range(3_000)
    )
    [row] = find_credentials(documents(spark, make_documents([text]))).collect()
    links = [
        [text[start:end] for _, start, end in credential]
        for credential in row.credentials
    ]
    assert links == [[f"pwd=p{n}", f"user=u{n}", f"host=h{n}"] for n in range(3_000)]


def test_url_credentials_have_no_length_limit(spark):
    logins = [
        ("ada", "p" * 256),
        ("ada", "p" * 257),
        ("u" * 65, "pw1"),
        ("é😀" * 500, "x:😀" * 10**5),
    ]
    logins.append(("ada", ".".join(["madeUp0" * 50] * 3)))
    texts = [
        f"😀 https://{user}:{password}@db.example:8443/x" for user, password in logins
    ]
    incomplete_urls = ["https://ada:" + "p" * 10**6, "://u:" * 10**5]
    result = sorted(
        find_credentials(
            documents(spark, make_documents([*texts, *incomplete_urls]))
        ).collect()
    )
    for (user, password), text, row in zip(
        logins, texts, result[: len(texts)], strict=True
    ):
        url_credentials = [
            credential
            for credential in row.credentials
            if credential.secret.kind == "url_password"
        ]
        links = [
            [text[start:end] for _, start, end in credential]
            for credential in url_credentials
        ]
        assert links == [[password, user, "db.example:8443"]]
    assert [row.spans for row in result[len(texts) :]] == [[], []]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.credential_scan(spark, write_documents(tmp_path, [])).collect() == []


def test_links_match_brute_force_pairwise_search(spark):
    # These credential values are fake.
    text_by_role = {
        "secret": "pwd=abc",
        "identifier": "user=bob",
        "endpoint": "host=db",
    }
    rng, texts, expected = random.Random(4), [], []
    for _ in range(200):
        text, scope, parts = "", 0, []
        for role in rng.choices(list(text_by_role), k=12):
            parts.append((role, scope, len(text), len(text) + len(text_by_role[role])))
            separator = (
                "\n\n" if rng.random() < 0.15 else " " * rng.choice([1, 5, 19, 20, 21])
            )
            text = text + text_by_role[role] + separator
            scope = scope + (separator == "\n\n")
        texts.append(text)
        links = [
            (
                part[2],
                *(nearest(part, parts, role, 20) for role in list(text_by_role)[1:]),
            )
            for part in parts
        ]
        is_secret = [role == "secret" for role, *_ in parts]
        expected.append(
            [link for link in compress(links, is_secret) if link[1:] != (None, None)]
        )
    result = sorted(
        find_credentials(documents(spark, make_documents(texts)), reach=20).collect()
    )
    assert [
        [tuple(part and part.start for part in link) for link in row.credentials]
        for row in result
    ] == expected


def nearest(secret, parts, role, max_distance):
    """Return the start offset of the nearest `role` part in the secret's scope and within `max_distance`, or None."""
    _, scope, start, end = secret
    candidates = [
        (max(part[2] - end, start - part[3]), part[2])
        for part in parts
        if part[:2] == (role, scope)
    ]
    return min(
        (pair for pair in candidates if pair[0] <= max_distance), default=(0, None)
    )[1]
