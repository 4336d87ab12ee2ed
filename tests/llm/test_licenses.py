import re
import textwrap
from pathlib import Path
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import frame, load_table
from tests.llm.corpora import LONG_TEXT, documents, generate_text
from tiltwise.llm import queries
from tiltwise.llm.license_templates import LicenseTemplate, standard_templates
from tiltwise.llm.licenses import NormalizedText, align, scan_licenses
from tiltwise.llm.text import code_points

text_strategy = st.text("abc", max_size=30)


def scan_license_matches(spark, texts, **options) -> list[list]:
    rows = scan_licenses(documents(spark, texts), **options).collect()
    return [row.matches for row in sorted(rows)]


@given(text_strategy, text_strategy, st.text("abc", min_size=17, max_size=17))
def test_common_17_character_substring_shares_a_fingerprint(prefix, suffix, substring):
    texts = (
        NormalizedText(code_points(text))
        for text in (substring, prefix + substring + suffix)
    )
    substring_hashes, text_hashes = (set(text.fingerprints()[0]) for text in texts)
    assert substring_hashes and substring_hashes <= text_hashes


def test_alignment_tolerates_edits_only_within_band():
    template = list("abcdefghijkl")
    words = list("..abcdeXghi___jkl..")
    assert align(template, words, diagonal=2, band=3) == (11, 2, 16)
    assert align(template, words, diagonal=2, band=2) == (8, 2, 10)
    assert align(template, list("defghi"), diagonal=-3, band=0) == (6, 0, 5)


def test_each_template_matches_only_its_own_license(spark):
    templates = standard_templates()
    texts = [
        f"😀 {generate_text(1, 20)}\n{template.text}\n{generate_text(2, 20)}"
        for template in templates
    ]
    for template, text, (match,) in zip(
        templates, texts, scan_license_matches(spark, texts), strict=True
    ):
        assert (match.license, match.coverage) == (template.license, 1)
        assert text[match.start : match.end] == template.text.rstrip("./")


def test_matches_edited_repeated_and_distant_notices_but_not_near_misses(spark):
    mit_text = next(
        template.text for template in standard_templates() if template.license == "MIT"
    )
    edited = mit_text.replace("free of charge, ", "").replace(
        "merge,", "merge, mix, remix, and"
    )
    comment = textwrap.indent(
        textwrap.fill(" ".join(edited.upper().split()), 40), " * "
    )
    notice = "Released under the MIT License."
    near_misses = [
        "Released under the Acme License",
        "Licensed under CC BY-NC 9.0",
        mit_text[:200],
    ]
    texts = [
        comment,
        f"{notice} {notice} {LONG_TEXT} All rights reserved",
        *near_misses,
    ]
    (match,), notice_matches, *near_miss_matches = scan_license_matches(spark, texts)
    assert (match.license, match.start, match.end) == ("MIT", 3, len(comment) - 1)
    assert match.coverage == match.matched_words / (match.matched_words + 3)
    assert [match.license for match in notice_matches] == [
        "MIT",
        "MIT",
        "All-Rights-Reserved",
    ]
    assert near_miss_matches == [[], [], []]


def test_full_license_files_match_only_their_own_license(spark):
    license_dir = Path("/usr/share/common-licenses")
    if not license_dir.is_dir():
        pytest.skip("This system has no folder of license texts.")
    licenses = {
        "BSD": "BSD-3-Clause",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-3": "LGPL-3.0",
    }
    licenses |= {
        name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")
    }
    actual = scan_license_matches(
        spark, [(license_dir / file).read_text() for file in licenses]
    )
    assert [{match.license for match in matches} for matches in actual] == [
        {name} for name in licenses.values()
    ]


def test_matches_tags_versioned_headers_and_truncated_texts_but_not_mentions(spark):
    mit_text = next(
        template.text for template in standard_templates() if template.license == "MIT"
    )
    texts = [
        "Name: example\nLicense: MIT\n",
        "This program is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License version 2 as published by the Free Software Foundation.",
        " ".join(mit_text.split()[:66]),
        "We compared the GNU Lesser General Public License, version 2.1 with others.",
    ]
    (tag,), (header,), (truncated,), mention = scan_license_matches(spark, texts)
    assert (tag.license, header.license, truncated.license, mention) == (
        "MIT",
        "GPL-2.0",
        "MIT",
        [],
    )
    assert (truncated.matched_words, truncated.coverage) == (67, 67 / 87)


def test_ties_are_broken_by_license_name(spark):
    # Synthetic licenses.
    templates = [
        LicenseTemplate(name, "all bears may copy this work freely")
        for name in ("Zeta", "Beta")
    ]
    assert [
        match.license
        for match in scan_license_matches(
            spark, [templates[0].text], templates=templates
        )[0]
    ] == ["Beta"]


def test_spans_match_unbanded_alignment_against_all_templates(spark):
    # Synthetic licenses, and copies with random word deletions, insertions and substitutions.
    rng = Random(0)
    templates = [
        LicenseTemplate(f"L{i}", generate_text(100 + i, 15 + 9 * i)) for i in range(8)
    ]
    texts = []
    for i in range(40):
        edits = (
            [[word], [], ["other"], [word, "more"]]
            for word in templates[i % 8].text.split()
        )
        words = [
            word
            for variants in edits
            for word in rng.choices(variants, [30, 1, 1, 1])[0]
        ]
        texts.append(
            f"{generate_text(i, 20)} {' '.join(words[: rng.randint(10, 90)])} {generate_text(-i, 9)}"
        )

    def find_best_alignment(template: list[str], words: list[str]) -> tuple:
        cells = {}
        for i, template_word in enumerate(template):
            for j, word in enumerate(words):
                score, n_matched, first, last = cells.get((i - 1, j - 1), (0, 0, j, j))
                gaps = (
                    cells[position]
                    for position in [(i - 1, j), (i, j - 1)]
                    if position in cells
                )
                candidates = [
                    (prev_score - 1, *rest)
                    for prev_score, *rest in [(score, n_matched, first, last), *gaps]
                ]
                if word == template_word:
                    candidates.append((score + 2, n_matched + 1, first, j))
                if max(candidates)[0] > 0:
                    cells[i, j] = max(candidates)
        return max(cells.values(), default=(0, 0, 0, 0))[1:]

    actual = scan_license_matches(spark, texts, templates=templates)
    for text, matches in zip(texts, actual, strict=True):
        expected = []
        word_spans = [word.span() for word in re.finditer(r"\S+", text)]
        for license, template, _ in templates:
            n_matched, first, last = find_best_alignment(template.split(), text.split())
            if (
                coverage := n_matched / len(template.split())
            ) >= 0.8 or n_matched >= 35:
                expected.append(
                    (
                        license,
                        word_spans[first][0],
                        word_spans[last][1],
                        coverage,
                        n_matched,
                    )
                )
        assert list(map(tuple, matches)) == expected
    assert 10 < sum(map(len, actual)) < 40


def test_custom_templates(spark):
    # Synthetic license.
    templates = [
        LicenseTemplate("Frei", "Dieses Werk dürfen alle Bären nach Belieben kopieren")
    ]
    ((match,),) = scan_license_matches(
        spark, [f"»{templates[0].text.upper()}«"], templates=templates
    )
    assert tuple(match) == ("Frei", 1, 1 + len(templates[0].text), 1, 8)
    with pytest.raises(ValueError, match="10 letters"):
        scan_license_matches(
            spark, [], templates=[LicenseTemplate("Short", "too short")]
        )


def test_job_detects_license_notices_in_corpus(spark, medium_dir):
    notices = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public License",
        "MIT": "MIT License",
    }
    texts = frame(load_table(medium_dir, "documents"), "doc_id").text
    expected = [
        ",".join(name for name in notices if notices[name] in text) for text in texts
    ]
    assert (
        frame(queries.license_notices(spark, medium_dir), "doc_id").licenses.tolist()
        == expected
    )
