"""Reference span reports computed with Python's `re` module."""

import random
import re
from collections import Counter

from tests.llm.corpora import digest, text_of


def expected_report(rows, rules):
    """Return each row's id, match count per kind and span digest. `rules` maps each kind to (pattern, predicate)."""
    report = Counter()
    for row in rows:
        spans = [
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, predicate)) in enumerate(rules.items())
            for match in re.finditer(pattern, text_of(row), re.ASCII)
            if predicate(match)
        ]
        counts = [
            sum(rule_index == i for _, rule_index, _ in spans)
            for i in range(len(rules))
        ]
        report[
            (
                row["doc_id"],
                *counts,
                digest(",".join(label for _, _, label in sorted(spans))),
            )
        ] += 1
    return report


def generate_random_texts(fragments, count):
    """Concatenate random fragments into texts with adjacent, overlapping and partial matches."""
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]
