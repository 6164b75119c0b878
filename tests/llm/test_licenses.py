"""Test license scanning against hand-written cases and a brute-force comparison of all passages and templates."""

import itertools
import random
import re
import textwrap

import pytest

from fulmen.llm.license_catalogue import template_bigrams, tokenize_template
from fulmen.llm.license_templates import STANDARD_TEMPLATES
from fulmen.llm.licenses import scan_licenses
from fulmen.llm.queries import document_licenses
from tests.llm.corpus import documents, replace_random_words, prose
from tests.samples import rows_of

TEMPLATES = [
    (name, template_bigrams(text), len(tokenize_template(text)) - 1)
    for name, text in STANDARD_TEMPLATES
]


def brute_force_licenses(text: str, threshold: float) -> list[str]:
    bigrams = list(itertools.pairwise(tokenize_template(text)))
    passages = set()
    matches = []
    selected = []
    for parts in ([text], text.split("\n"), re.split(r"\n|(?<=[.!?])\s", text)):
        offsets = itertools.accumulate(
            (len(tokenize_template(part)) for part in parts), initial=0
        )
        passages |= {
            (start, end - 1)
            for start, end in itertools.pairwise(offsets)
            if end > start
        }
    for name, template, length in TEMPLATES:
        for start, end in passages | {
            (start, start + length) for start in range(len(bigrams) - length + 1)
        }:
            window = set(bigrams[start:end])
            if (
                dice := 2 * len(window & template) / (len(window) + len(template))
            ) >= threshold:
                indices = [bigrams.index(bigram, start) for bigram in window & template]
                matches.append(
                    (
                        len(template - window) - len(window & template),
                        -dice,
                        name,
                        min(indices),
                        max(indices),
                    )
                )
    for *_, name, first, last in sorted(matches):
        if all(last < start or end < first for _, start, end in selected):
            selected.append((name, first, last))
    return sorted({name for name, *_ in selected})


def notice(name: str, prefix: str) -> str:
    return next(
        text
        for license_id, text in STANDARD_TEMPLATES
        if license_id == name and text.startswith(prefix)
    )


def test_detects_wrapped_and_inline_notices_in_long_paragraphs(spark):
    prefixes = {
        "MIT": "Permission",
        "MPL-2.0": "This Source",
        "CC-BY-NC-SA-4.0": "This work",
    }
    prefixes |= dict.fromkeys(
        ["GPL-2.0", "GPL-3.0", "LGPL-3.0", "AGPL-3.0"], "This program is free"
    )
    cases = []
    for name, prefix in prefixes.items():
        for n_before, n_after in ((0, 40), (300, 300), (40, 0)):
            inline = f"{prose(1, n_before)} {notice(name, prefix)} {prose(2, n_after)}"
            cases += [
                (inline, name),
                (textwrap.fill(inline, 80), name),
                (textwrap.fill(inline, 32), name),
            ]
    actual = rows_of(
        scan_licenses(
            documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
        )
    )
    assert [row[1:] for row in actual] == [
        (name, 1.0, [name], True) for _, name in cases
    ]


def test_detects_any_number_of_adjacent_notices(spark):
    headers = [notice(name, "This program is free") for name in ("GPL-2.0", "LGPL-3.0")]
    texts = [
        " ".join([*headers, notice("MIT", "Permission")]).replace(".", ""),
        f"{prose(0, 2)}. All rights reserved. {notice('MIT', 'Permission')}",
        "released under the MIT License " * 5000 + "released under the ISC License",
    ]
    actual = rows_of(scan_licenses(documents(spark, list(enumerate(texts)))))
    expected = [
        ["GPL-2.0", "LGPL-3.0", "MIT"],
        ["LicenseRef-all-rights-reserved", "MIT"],
        ["ISC", "MIT"],
    ]
    assert [row[3] for row in actual] == expected


def test_detects_reworded_license_statements_and_bsd_clauses(spark):
    # The notices and the copyright holder are fictional.
    two_clauses = """Copyright (c) 2020 Example Works. All rights reserved.

    Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met:
    * Redistributions of source code must retain the copyright
      notice, this list of conditions and the following disclaimer.
    * Redistributions in binary form must reproduce the copyright notice,
      this list of conditions and the following disclaimer in the
      documentation or other materials provided with the distribution.
    """
    third_clause = """* The name of Example Works may not be used to endorse or promote products
      derived from this software without specific prior written permission."""
    cases = [
        ("This project is licensed under the MIT License.", ["MIT"]),
        (
            "Our little parser is distributed under the ISC licence, see COPYING.",
            ["ISC"],
        ),
        (
            "You may use it under the terms of the BSD 3-Clause License.",
            ["BSD-3-Clause"],
        ),
        (
            "The photographs are available under CC BY-SA 4.0 unless noted.",
            ["CC-BY-SA-4.0"],
        ),
        ("This project is licensed under the Example License.", []),
        (two_clauses, ["BSD-2-Clause", "LicenseRef-all-rights-reserved"]),
        (
            two_clauses + third_clause,
            ["BSD-3-Clause", "LicenseRef-all-rights-reserved"],
        ),
    ]
    actual = rows_of(
        scan_licenses(
            documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
        )
    )
    assert [(row[1], row[3]) for row in actual] == [
        (next(iter(licenses), None), licenses) for _, licenses in cases
    ]


def test_detects_notices_regardless_of_formatting(spark):
    mit_grant = next(
        text
        for name, text in STANDARD_TEMPLATES
        if text.startswith("Permission is hereby")
    )
    block_comment = (
        "/* Title\n *\n * "
        + mit_grant.replace(", ", ",\n * ")
        + "\n *\n * "
        + prose(0, 300)
    )
    tied_licenses = ["CC-BY-NC-4.0", "LicenseRef-all-rights-reserved"]
    cases = [
        (None, None, []),
        ("", None, []),
        (
            "The license fee was reserved under version two of the public rights act.",
            None,
            [],
        ),
        (block_comment, "MIT", ["MIT"]),
        (
            f"{prose(1, 200_000)}. RELEASED UNDER THE MIT LICENCE! {prose(2, 50)}",
            "MIT",
            ["MIT"],
        ),
        (
            "All rights reserved.\nLicensed under CC BY-NC 4.0",
            tied_licenses[0],
            tied_licenses,
        ),
    ]
    rows = [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)]
    actual = rows_of(scan_licenses(documents(spark, [(None, None), *rows, rows[-1]])))
    expected = [
        (best, best and 1.0, licenses, best and True)
        for _, best, licenses in [cases[0], *cases, cases[-1]]
    ]
    assert [row[1:] for row in actual] == expected


def test_identifies_every_template_embedded_mid_line(spark):
    texts = [
        f"{prose(1, 20)} {text.rstrip('.')} {prose(2, 20)}"
        for _, text in STANDARD_TEMPLATES
    ]
    actual = rows_of(
        scan_licenses(documents(spark, list(enumerate(texts))).repartition(4))
    )
    assert [row[1:] for row in actual] == [
        (name, 1.0, [name], True) for name, _ in STANDARD_TEMPLATES
    ]


def test_match_is_inexact_when_negated_or_version_or_restriction_differs(spark):
    header = notice("GPL-2.0", "This program is free")
    cases = [
        ("This work is licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-ND-4.0", True),
        ("Licensed under CC BY-NC-SA 3.0", "CC-BY-NC-SA-3.0", True),
        (
            "Available under the Creative Commons Attribution-ShareAlike 3.0 Unported License.",
            "CC-BY-SA-3.0",
            True,
        ),
        ("// SPDX-License-Identifier: GPL-3.0-only", "GPL-3.0-only", True),
        ("Released under the GNU General Public License, version 3.0", "GPL-3.0", True),
        (
            "Released under the GNU General Public License, version 2. 5 people helped.",
            "GPL-2.0",
            True,
        ),
        ("Believe it or not. Released under the MIT License.", "MIT", True),
        ("This work is not licensed under the MIT License.", "MIT", False),
        ("It is no longer\ndistributed under the ISC License.", "ISC", False),
        ("The logo isn't available under CC BY 4.0.", "CC-BY-4.0", False),
        (
            "Released under the GNU General Public License, version 2.7",
            "GPL-2.0",
            False,
        ),
        (header.replace("version 2", "version 2.7"), "GPL-2.0", False),
        (header.replace("version 2", "version 9"), "GPL-1.0", False),
        (header.replace("GNU General", "GNU Affero General"), "GPL-2.0", False),
        (
            "This software is licensed under the Apache License, Version 1.1",
            "Apache-2.0",
            False,
        ),
        ("This work is licensed under CC BY 4.0 NonCommercial", "CC-BY-4.0", False),
    ]
    result_df = scan_licenses(
        documents(spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)])
    )
    assert [
        (cases[doc_id][0], *rest)
        for doc_id, *rest in rows_of(result_df, "doc_id", "license", "exact")
    ] == cases


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_scan_matches_brute_force(spark, threshold):
    rng, texts = random.Random(1), []
    for _, template in STANDARD_TEMPLATES:
        words = replace_random_words(template, rng.random(), rng.randint(0, 2)).split()
        texts.append(
            " ".join(
                words[rng.randint(0, len(words) // 2) :]
                + prose(template, rng.randint(0, 3)).split()
            )
        )
    actual = rows_of(
        scan_licenses(
            documents(spark, list(enumerate(texts))).repartition(4), threshold=threshold
        )
    )
    assert [row[3] for row in actual] == [
        brute_force_licenses(text, threshold) for text in texts
    ]
    assert 10 < sum(bool(row[3]) for row in actual) < len(texts)


def test_job_detects_sample_notices_without_python_udfs_or_shuffle(
    spark, sample_dir, corpus_database, plans_run
):
    actual = rows_of(document_licenses(spark, sample_dir))
    expected_sql = "SELECT doc_id, regexp_matches(text, '(?i)license|rights reserved') FROM documents ORDER BY doc_id"
    assert [(row[0], bool(row[1])) for row in actual] == corpus_database.sql(
        expected_sql
    ).fetchall()
    assert not re.search("Python|Arrow|Pandas|Exchange", "".join(plans_run()))
