"""Test license matching against dense TF-IDF, and inheritance against a recursive lookup. All files are synthetic."""

from __future__ import annotations

import math
import random
import re
import textwrap
from collections import Counter

import pytest

from shelflens.llm.license_templates import TEMPLATES, LICENSE_TEXTS
from shelflens.llm.licenses import detect_license, scan_licenses
from tests.llm.corpora import collect_by_id, documents, generate_text


def notices(spark, texts):
    rows_by_id = collect_by_id(
        documents(spark, texts).select("doc_id", detect_license("text").alias("notice"))
    )
    return [rows_by_id[doc_id].notice for doc_id in range(len(texts))]


def scan(spark, files):
    df = spark.createDataFrame(
        [(n, *file) for n, file in enumerate(files)],
        "doc_id long, path string, text string",
    )
    rows_by_id = collect_by_id(scan_licenses(df))
    return [
        (rows_by_id[n].license, rows_by_id[n].origin, rows_by_id[n].license_path)
        for n in range(len(files))
    ]


def terms(text):
    words = re.findall("[a-z0-9]+", text.lower())
    return Counter([*words, *zip(words, words[1:])])


def max_cosine_similarity(text, spdx_id):
    doc_freq = Counter(term for _, template in TEMPLATES for term in terms(template))

    def unit_vector(text):
        idf = {
            term: 1 + math.log(len(TEMPLATES) / doc_freq.get(term, len(TEMPLATES)))
            for term in terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    vectors = [
        unit_vector(template)
        for template_id, template in TEMPLATES
        if template_id == spdx_id
    ]
    return max(
        sum(weight * vector[term] for term, weight in unit_vector(text).items())
        for vector in vectors
    )


def test_similarity_matches_tf_idf_cosine(spark):
    cases = [
        (
            "Apache-2.0",
            "This little work is licensed under the Apache License version 2.0 only",
        )
    ]
    cases += [
        (spdx_id, f"Note {' '.join(re.findall('[A-Za-z0-9]+', text))} kalo kalo")
        for spdx_id, text in TEMPLATES
    ]
    expected = [
        (spdx_id, pytest.approx(max_cosine_similarity(text, spdx_id)))
        for spdx_id, text in cases
    ]
    assert notices(spark, [text for _, text in cases]) == expected


def test_distinguishes_license_variants_and_unknown_licenses_stop_inheritance(spark):
    unknown_tags = ("BUSL-1.1", "SSPL-1.0", "Zlib", "UNLICENSED")
    cases = {
        "This work is licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "This work is licensed under CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0",
        "This work is licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "This work is licensed under CC BY-NC-SA 3.0": "NOASSERTION",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 License": "NOASSERTION",
        "Licensed under the Apache License, Version 1.0": "NOASSERTION",
        "Released under the BSD 4-Clause License": "NOASSERTION",
        "Licensed under the GNU Affero General Public License, version 2": "NOASSERTION",
        **{f"// SPDX-License-Identifier: {tag}": "NOASSERTION" for tag in unknown_tags},
        "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "MIT License": "MIT",
        "License: MIT": "MIT",
        "GPLv3": "GPL-3.0",
    }
    non_notices = ["Version 2.0", "Mit.", "By nd.", "License", "1.1"]
    files = [
        ("LICENSE", LICENSE_TEXTS["ISC"]),
        *(("code.c", text) for text in [*cases, *non_notices]),
    ]
    expected = [(spdx_id, "header") for spdx_id in cases.values()] + [
        ("ISC", "inherited")
    ] * len(non_notices)
    assert [row[:2] for row in scan(spark, files)[1:]] == expected


def test_rejects_near_match_even_without_a_closer_template(spark):
    templates_without_nc = [
        template for template in TEMPLATES if "NC" not in template[0]
    ]
    notice = detect_license("text", templates_without_nc).alias("notice")
    actual = (
        documents(spark, ["This work is licensed under CC BY-NC-SA 4.0"])
        .select(notice)
        .first()
    )
    assert actual.notice == ("NOASSERTION", None)


def test_detects_every_template_as_wrapped_comment_inside_other_text(spark):
    rng = random.Random(21)
    comments = [
        textwrap.indent(textwrap.fill(template, 50), " * ") for _, template in TEMPLATES
    ]
    actual = notices(
        spark,
        [
            f"{generate_text(rng, 30)}\n/*\n{comment}\n */\n{generate_text(rng, 30)}"
            for comment in comments
        ],
    )
    assert [notice.license for notice in actual] == [
        spdx_id for spdx_id, _ in TEMPLATES
    ]


def test_license_overrides_all_rights_reserved_and_incidental_mentions_are_ignored(
    spark,
):
    reserved_text = f"Copyright 2020 Somebody Madeup Limited.\nAll rights reserved.\n\n{LICENSE_TEXTS['BSD-3-Clause']}"
    actual = notices(
        spark,
        [
            reserved_text,
            "You may need a license for this.",
            "All of the rights.",
            "",
            None,
        ],
    )
    assert [notice and notice.license for notice in actual] == [
        "BSD-3-Clause",
        None,
        None,
        None,
        None,
    ]


def test_detects_banner_with_mostly_out_of_vocabulary_words(spark):
    # The product and author are fictional.
    banner = (
        "/*! Foo Slider v1.4 | (c) 2021 Jane Doe | Released under the MIT License */"
    )
    actual = notices(
        spark, [banner, f"{banner}\n{generate_text(random.Random(23), 30)}"]
    )
    assert actual == [("MIT", pytest.approx(max_cosine_similarity(banner, "MIT")))] * 2


def test_files_inherit_license_from_nearest_ancestor(spark):
    rng = random.Random(22)
    folders = sorted(
        {tuple(rng.choices(["a", "ab", "b"], k=rng.randint(1, 4))) for _ in range(150)}
    )
    folder_licenses = {
        folder: rng.choice(list(LICENSE_TEXTS)) for folder in rng.sample(folders, 15)
    }
    files = [
        ("/".join([*folder, "code.py"]), generate_text(rng, 2)) for folder in folders
    ]
    files += [
        ("/".join([*folder, "LICENSE"]), LICENSE_TEXTS[spdx_id])
        for folder, spdx_id in folder_licenses.items()
    ]

    def resolve_license(folder):
        if folder in folder_licenses:
            return folder_licenses[folder], "inherited", "/".join([*folder, "LICENSE"])
        return resolve_license(folder[:-1]) if folder else (None, "none", None)

    assert scan(spark, files)[: len(folders)] == list(map(resolve_license, folders))


def test_identifies_license_files_by_name(spark):
    license_files = [
        "LICENCE",
        "COPYING.LESSER",
        "LICENSE.APACHE",
        "LICENSE_MIT.txt",
        "MIT-LICENSE.md",
        "COPYING.GPLv3",
    ]
    code_files = ["license.py", "license_check.txt", "submit-license.md", "copyright.c"]
    origins = [
        origin
        for _, origin, _ in scan(
            spark, [(name, "") for name in license_files + code_files]
        )
    ]
    assert origins == ["license_file"] * len(license_files) + ["inherited"] * len(
        code_files
    )


def test_handles_headers_ties_unknown_licenses_and_edge_case_paths(spark):
    cases = [
        ("COPYING", LICENSE_TEXTS["MIT"], ("MIT", "license_file", "COPYING")),
        ("license.md", LICENSE_TEXTS["ISC"], ("ISC", "license_file", "license.md")),
        ("/./deep//er/licenses.py", None, ("MIT", "inherited", "COPYING")),
        (
            "own.c",
            "// SPDX-License-Identifier: GPL-2.0",
            ("GPL-2.0", "header", "own.c"),
        ),
        (
            "vendor/LICENSE",
            "Ask us first",
            ("NOASSERTION", "license_file", "vendor/LICENSE"),
        ),
        ("vendor/lib.c", "", ("NOASSERTION", "inherited", "vendor/LICENSE")),
        (None, "text", (None, "none", None)),
        ("", "text", (None, "none", None)),
    ]
    assert scan(spark, [case[:2] for case in cases]) == [case[2] for case in cases]
