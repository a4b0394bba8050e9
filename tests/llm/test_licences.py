import random
import textwrap
from itertools import pairwise
from pathlib import Path

import pytest
import regex

from rigline.llm.licence_templates import FULL_TEXTS, TEMPLATES, Template
from rigline.llm.licences import scan_licences
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bag,
    replace_random_words,
    make_document_rows,
    random_text,
    table,
)


def terms(text):
    return regex.findall(
        r"(?:[\p{L}\p{N}]*[0-9](?:\.[0-9]+)+|[\p{L}\p{N}]+)", text.lower()
    )


def bigrams(text):
    return set(pairwise(terms(text)))


TEMPLATE_BIGRAMS = [
    (
        name,
        bigrams(text),
        set().union(*map(bigrams, required_phrases)),
        len(terms(text)) - 1,
    )
    for name, text, required_phrases in TEMPLATES
]


def score_template(text_bigrams, name, template_bigrams, required):
    dice = (
        2
        * len(text_bigrams & template_bigrams)
        / (len(text_bigrams) + len(template_bigrams))
        * (required <= text_bigrams)
    )
    return -len(text_bigrams & template_bigrams) * dice, -dice, name


def reference_window_matches(text, min_dice):
    """Score every template-sized sliding window and yield the best non-overlapping matches."""
    pairs = list(pairwise(terms(text)))
    text_bigrams = bigrams(text)
    candidates = []
    for name, template_bigrams, required, width in TEMPLATE_BIGRAMS:
        may_match = template_bigrams & text_bigrams and required <= text_bigrams
        for start in range(max(len(pairs) - width, 0) + 1) if may_match else ():
            window = pairs[start : start + width]
            if (
                -(
                    match := score_template(
                        set(window), name, template_bigrams, required
                    )
                )[1]
                >= min_dice
            ):
                hits = [
                    pos
                    for pos, pair in enumerate(window, start)
                    if pair in template_bigrams
                ]
                candidates.append((match, hits[0], hits[-1]))
    covered = set()
    for match, first, last in sorted(candidates):
        if covered.isdisjoint(range(first, last + 1)):
            covered.update(range(first, last + 1))
            yield match


def reference_licence_matches(text, min_dice):
    """Match every passage and window against every template by brute force, without pruning."""
    matches = list(reference_window_matches(text, min_dice))
    parts = [*text.split("\n"), *text.split("\n\n")]
    sentences = [
        sentence for part in parts for sentence in regex.split(r"[.!?]\s", part)
    ]
    for passage_bigrams in map(bigrams, {text, *parts, *sentences}):
        best = min(
            (
                score_template(passage_bigrams, *template[:3])
                for template in TEMPLATE_BIGRAMS
            ),
            key=lambda match: match[1:],
        )
        matches += [best] if -best[1] >= min_dice else []
    if not matches:
        return None, None, []
    return min(matches)[2], -min(matches)[1], sorted({name for *_, name in matches})


# Maps the licence files installed on Debian-based systems to their licence IDs.
PUBLISHED_LICENCES = {
    "Apache-2.0": "Apache-2.0",
    "BSD": "BSD-3-Clause",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2",
    "GFDL-1.3": "GFDL-1.3",
    "GPL-1": "GPL-1.0",
    "GPL-2": "GPL-2.0",
    "GPL-3": "GPL-3.0",
    "LGPL-2": "LGPL-2.0",
    "LGPL-2.1": "LGPL-2.1",
    "LGPL-3": "LGPL-3.0",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


def test_published_texts_match_only_their_own_licence(spark):
    installed = Path("/usr/share/common-licenses").glob("*")
    files = [file for file in installed if file.name in PUBLISHED_LICENCES]
    if not files:
        pytest.skip("needs the system's licence texts")
    actual = scan_licences(
        table(spark, make_document_rows(file.read_text() for file in files))
    ).collect()
    for file, row in zip(files, sorted(actual)):
        spdx_ids = [
            name for name in row["licences"] if not name.startswith("LicenseRef")
        ]
        assert (row["licence"], spdx_ids) == (
            PUBLISHED_LICENCES[file.name],
            [PUBLISHED_LICENCES[file.name]],
        )


def test_never_reports_wrong_licence_version(spark):
    cases = {
        "Licensed under the GNU Lesser General Public License, version 2.1": [
            "LGPL-2.1"
        ],
        "It is licensed under the GNU General Public License v3.0 or later": [
            "GPL-3.0"
        ],
        "Licensed under the GNU General Public License, version 2.7": [],
        "Licensed under the GNU Affero General Public License, version 1": [],
        "Photos are licensed under CC BY-NC-SA 3.0.": ["CC-BY-NC-SA-3.0"],
        "This work is licensed under CC BY-NC-SA 1.0.": [],
        "This project is licensed under the Eclipse Public License, version 2.0": [],
        "This project is licensed under the Zlib License": [],
        "The tool is licensed under the ISC License": ["ISC"],
        "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"],
        "# SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        FULL_TEXTS["GPL-3.0"].replace("version 3", "version 4"): [],
    }
    actual = scan_licences(table(spark, make_document_rows(cases))).collect()
    assert [row["licences"] for row in sorted(actual)] == list(cases.values())


def test_identifies_licences_in_notices_and_wrapped_headers(spark):
    header = textwrap.indent(FULL_TEXTS["Apache-2.0"].upper(), " * ", lambda line: True)
    cases = {
        f"{random_text(0, 500)}\nLicensed under CC BY-NC 4.0.\n{random_text(1, 50)}": [
            "CC-BY-NC-4.0"
        ],
        "licensed under cc by 4.0": ["CC-BY-4.0"],
        "This work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        f"/*{header}\n */\n{random_text(2, 900)}": ["Apache-2.0"],
        f"Copyright (c) 2020 A. Nobody\n{FULL_TEXTS['MIT']}": ["MIT"],
        "Released under the MIT License.\nAll rights reserved.": [
            "LicenseRef-All-Rights-Reserved",
            "MIT",
        ],
        f"{random_text(3, 80)}. Released under the MIT License. {random_text(4, 80)}": [
            "MIT"
        ],
        f"{random_text(5, 30)}. Licensed under the Apache\nLicense, Version 2.0. See it.": [
            "Apache-2.0"
        ],
        "Copyright 2020 A. Nobody. All rights reserved.": [
            "LicenseRef-All-Rights-Reserved"
        ],
        f"{FULL_TEXTS['BSD-2-Clause']}\n\n{random_text(6, 900)}": ["BSD-2-Clause"],
        f"{FULL_TEXTS['BSD-3-Clause']}\n\n{random_text(6, 900)}": ["BSD-3-Clause"],
        "She was released under the condition that she kept her license.": [],
    }
    actual = scan_licences(
        table(spark, make_document_rows(cases)), keep=["text"]
    ).collect()
    assert {row["text"]: row["licences"] for row in actual} == cases


def test_detects_embedded_full_texts_regardless_of_layout(spark):
    cases = {}
    for name, full_text in FULL_TEXTS.items():
        clauses = [
            " ".join(part.split())
            for part in regex.split(r"\n\n|\n(?= +\d\. )", full_text)
        ]
        wrapped = "\n\n".join(map(textwrap.fill, clauses))
        for sep, text in (
            ("\n\n", wrapped),
            ("\n", "\n".join(clauses)),
            (" ", " ".join(clauses)),
        ):
            cases[sep.join([random_text(0, 200), text, random_text(1, 200)])] = (
                name,
                1.0,
                [name],
            )
    actual = scan_licences(table(spark, make_document_rows(cases))).collect()
    assert [row[1:] for row in sorted(actual)] == list(cases.values())


def test_detects_notices_within_a_sentence(spark):
    customised_bsd = FULL_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder nor", "Nobody nor"
    )
    cases = {
        "This software is released under the MIT License.": ["MIT"],
        "All photos on this site are licensed under CC BY-NC-SA 4.0 too": [
            "CC-BY-NC-SA-4.0"
        ],
        "Code is released under the MIT License and text licensed under CC BY 4.0 as of now": [
            "CC-BY-4.0",
            "MIT",
        ],
        "Note that this work is licensed under the GNU General Public License, version 3 for as "
        "long as we say nothing else": ["GPL-3.0"],
        " ".join(
            f"{random_text(0, 200)} all rights reserved {customised_bsd} {random_text(1, 200)}".split()
        ): [
            "BSD-3-Clause",
            "LicenseRef-All-Rights-Reserved",
        ],
        f"It was released under the {random_text(2, 5)} or the MIT License": [],
    }
    actual = scan_licences(table(spark, make_document_rows(cases))).collect()
    assert [row["licences"] for row in sorted(actual)] == list(cases.values())


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruning_preserves_window_matches(spark, min_dice):
    rng = random.Random(1)

    def make_noisy_licence(seed):
        words = terms(rng.choice(TEMPLATES).text)
        noisy_text = replace_random_words(
            " ".join(words), seed, rng.randint(0, len(words) // 6)
        )
        return f"{random_text(seed, rng.randint(0, 8))} {noisy_text}"

    rows = make_document_rows(
        " ".join(map(make_noisy_licence, range(n, n + 3))) for n in range(60)
    )
    expected = [
        (doc_id, *reference_licence_matches(text, min_dice))
        for doc_id, text, *_ in rows
    ]
    assert bag(scan_licences(table(spark, rows), min_dice=min_dice).collect()) == bag(
        expected
    )


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruning_preserves_matches_for_every_template(spark, min_dice):
    rng = random.Random(0)
    texts = [
        f"{replace_random_words(text, n, rng.randint(0, len(text.split()) // 4))} {random_text(n, rng.randint(0, 4))}"
        for n, (_, text, _) in enumerate(TEMPLATES)
    ]
    rows = make_document_rows(texts) + EDGE_CASE_ROWS
    expected = [
        (doc_id, *reference_licence_matches(text or "", min_dice))
        for doc_id, text, *_ in rows
    ]
    assert bag(scan_licences(table(spark, rows), min_dice=min_dice).collect()) == bag(
        expected
    )


def test_custom_templates_ties_and_empty_inputs(spark):
    templates = [
        Template("B", "for internal use only"),
        Template("A", "For internal use only!"),
    ]
    docs = table(spark, make_document_rows(["for internal use only"]))
    assert scan_licences(docs, templates, keep=["licence"]).collect() == [
        ("A", 1.0, ["A"])
    ]
    assert scan_licences(docs, [], keep=[]).collect() == [(None, None, [])]
    assert scan_licences(table(spark, []), templates).collect() == []


def test_large_template_catalogue(spark):
    catalogue = [
        Template(f"L{n}", random_text(f"licence {n}", 300)) for n in range(500)
    ]
    docs = table(
        spark,
        make_document_rows(
            [replace_random_words(catalogue[7].text, 0, 20), random_text(0, 300)]
        ),
    )
    assert bag(
        scan_licences(docs, catalogue).select("doc_id", "licence").collect()
    ) == [
        (0, "L7"),
        (1, None),
    ]
