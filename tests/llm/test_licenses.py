"""Test license detection on injected notices and against Dice coefficients computed without pruning."""

import re
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest

from dealtrail.llm.license_templates import LicenseTemplate, get_standard_templates
from dealtrail.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_numbered_documents,
    generate_text,
)

TEMPLATES = get_standard_templates()
MIT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


def dice_coefficient(left, right):
    left_bigrams, right_bigrams = (
        set(pairwise(re.findall("[a-z0-9]+", text.lower()))) for text in (left, right)
    )
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


def test_detects_every_template_embedded_in_text():
    rng = Random(3)
    texts = [
        f"{generate_text(rng, 50)} {template.text} {generate_text(rng, 50)}"
        for template in TEMPLATES
    ]
    names, similarities, _ = LicenseScanner(TEMPLATES, 0.8).scan(pa.array(texts))
    assert (names, set(similarities)) == (
        [template.license for template in TEMPLATES],
        {1.0},
    )


def test_pruning_preserves_full_text_matches_above_threshold():
    rng = Random(4)
    words = [f"w{i}" for i in range(400)]
    templates = [
        LicenseTemplate(f"L{n}", " ".join(rng.sample(words, n))) for n in range(4, 60)
    ]
    scanner = LicenseScanner(templates, 0.7)
    text_by_license = {t.license: t.text for t in templates}
    n_matched = 0
    for template in templates * 6:
        edited_words = template.text.split()[rng.randint(0, 3) :]
        for _ in range(rng.randint(0, 8)):
            edited_words.insert(rng.randrange(len(edited_words)), rng.choice(words))
        text = " ".join(edited_words)
        (name,), (similarity,), (matches,) = scanner.scan(pa.array([text]))
        if dice_coefficient(text, template.text) >= 0.7:
            n_matched += 1
            assert name == template.license and similarity >= dice_coefficient(
                text, template.text
            )
        for name, similarity, start, end in matches:
            assert (
                0.7
                <= similarity
                == pytest.approx(
                    dice_coefficient(text[start:end], text_by_license[name])
                )
            )
    assert 100 < n_matched < 6 * len(templates)


def test_handles_reworded_reformatted_and_adjacent_notices(spark):
    license_header = "\n".join(
        f" * {line}" for line in MIT.replace("AUTHORS", "FIRM").splitlines()
    )
    texts = [
        f"/* Copyright 2020 Nobody\n{license_header}\n */\nint main() {{}}",
        "Né à Zürich. RELEASED under the “MIT Licence”",
        "All rights reserved. Licensed under CC BY-NC 4.0.",
        "This work is licensed under the GNU General Public License.",
        "This work is licensed under the Imaginary License. The MIT campus reserved all rights.",
        *EDGE_CASE_TEXTS,
    ]
    scanned_df = scan_licenses(create_numbered_documents(spark, texts))
    assert collect_ordered_by_id(scanned_df, "matches.license") == [
        ["MIT"],
        ["MIT"],
        ["CC-BY-NC-4.0", "All-Rights-Reserved"],
        ["GPL"],
        *[[]] * (1 + len(EDGE_CASE_TEXTS)),
    ]
    (match,) = collect_ordered_by_id(scanned_df, "matches")[1]
    assert texts[1][match.start : match.end] == "RELEASED under the “MIT Licence"


def test_ties_break_alphabetically_and_empty_template_list_has_no_matches():
    templates = [
        LicenseTemplate("B", "use it freely"),
        LicenseTemplate("A", "use it freely"),
        LicenseTemplate("C", "use"),
    ]
    assert LicenseScanner(templates, 0.8).scan(pa.array(["Use it freely."]))[0] == ["A"]
    assert LicenseScanner([], 0.8).scan(pa.array(["Use it freely."])) == [
        [None],
        [None],
        [[]],
    ]


def test_detects_spdx_identifiers_in_source_files(spark):
    cases = {
        "// SPDX-License-Identifier: MIT\nint main() {}": "MIT",
        "# SPDX-License-Identifier: GPL-2.0-or-later\nimport os": "GPL-2.0",
        "/* SPDX-License-Identifier: LGPL-2.1 */ x = 1;": "LGPL-2.1",
        "<!-- SPDX-License-Identifier: CC-BY-NC-SA-4.0 -->": "CC-BY-NC-SA-4.0",
        "SPDX-License-Identifier: Zlib": None,
        "Add an SPDX license identifier to every file.": None,
    }
    assert collect_ordered_by_id(
        scan_licenses(create_numbered_documents(spark, cases)), "license"
    ) == list(cases.values())
