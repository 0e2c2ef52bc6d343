"""Tests for license classification. Examples defined here are synthetic and not used to train."""

from __future__ import annotations

import pytest

from termtide.llm import licenses, queries
from termtide.llm.corpus import read_corpus
from termtide.llm.license_texts import HARD_NEGATIVES, TEMPLATES
from tests.llm.support import (
    assert_native_plan,
    documents,
    make_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

HELD_OUT = {
    "The code in this repository is licensed under the MIT licence, see LICENSE.": "MIT",
    "Released under the MIT License.": "MIT",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this "
    'software and associated\ndocumentation files (the "Software"), to deal in the '
    "Software.": "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "// SPDX-License-Identifier: Apache-2.0 WITH exception": "Apache",
    "Our tool is licensed under the BSD 2-Clause License.": "BSD",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted.": "BSD",
    "This package is licensed under the ISC licence.": "ISC",
    "The game is licensed under the GNU General Public License, version 3 or later.": "GPL",
    "You can redistribute it and/or modify it under the terms of the GNU General Public License as "
    "published by the Free Software Foundation, either version 3 of the License.": "GPL",
    "The bindings are licensed under the GNU Lesser General Public License, version 3.": "LGPL",
    "The server is licensed under the GNU Affero General Public License v3.": "AGPL",
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "Photos are licensed under CC BY 4.0 unless noted.": "CC-BY",
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0.": "CC-BY-SA",
    "This article is licensed under CC BY-NC 3.0.": "CC-BY-NC",
    "The map is licensed under CC BY-ND 4.0!": "CC-BY-ND",
    "These notes are dedicated to the public domain.": "public-domain",
    "Copyright 2020 Some Firm. All Rights Reserved.": "proprietary",
    "© 2021 Eine Firma. Alle Rechte vorbehalten.": "proprietary",
    "He lost his driving licence under the new law.": "unknown",
    "MIT researchers released a new study of public transport.": "unknown",
    "Apache helicopters flew over version 2.0 of the base.": "unknown",
    "We reserved a table, all rights aside.": "unknown",
    "The general public may use this library free of charge.": "unknown",
    "The plugin is licensed under the European Union Public Licence.": "unknown",
    "Licensed under the Unicode License.": "unknown",
    "The docs are distributed under the GNU GPL, version 3 only.": "GPL",
    "All content is licensed under a Creative Commons Attribution 3.0 License.": "CC-BY",
    "Wiki pages are licensed under CC BY-SA 3.0 by their authors.": "CC-BY-SA",
    "© 2019 Une Société. Tous droits réservés.": "proprietary",
    "Pilots are licensed under the federal aviation rules.": "unknown",
    "Permission is needed to copy any person's files.": "unknown",
    "Er kam mit seinem Hund.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark) -> licenses.LicenseModel:
    return licenses.fit_license_model(spark)


def collect_licenses(spark, model, texts) -> list:
    return sorted(licenses.scan_licenses(documents(spark, texts), model).collect())


def test_classifies_held_out_paragraphs_correctly_or_as_unknown(spark, model):
    predictions = dict(
        zip(
            HELD_OUT,
            [row.license for row in collect_licenses(spark, model, HELD_OUT)],
            strict=True,
        )
    )
    errors = {
        text: family for text, family in predictions.items() if family != HELD_OUT[text]
    }
    assert len(errors) <= 0.1 * len(HELD_OUT) and set(errors.values()) <= {
        "unknown"
    }, errors


def test_recognizes_all_templates_and_rejects_hard_negatives(spark, model):
    expected = {text: family for family, texts in TEMPLATES.items() for text in texts}
    expected |= dict.fromkeys(HARD_NEGATIVES, "unknown")
    assert (
        dict(
            zip(
                expected,
                [row.license for row in collect_licenses(spark, model, expected)],
            )
        )
        == expected
    )


def test_prediction_requires_template_confirmation(spark, model):
    fragment_df = documents(spark, ["GNU Affero"])
    (paragraph,) = licenses.classify_paragraphs(fragment_df, model).collect()
    assert (paragraph.family, paragraph.confirmed) == ("AGPL", False)
    (scan_result,) = licenses.scan_licenses(fragment_df, model).collect()
    assert (scan_result.license, scan_result.n_unconfirmed) == ("unknown", 1)


def test_classifies_all_paragraphs_in_long_document(spark, model):
    filler = [f"{make_text(20, n)}." for n in range(5_000)]
    text = "\n".join(
        ["All rights reserved.", *filler, "Licensed under the\nMIT License."]
    )
    result_df = licenses.classify_paragraphs(documents(spark, [text]), model)
    assert_same_rows(
        result_df.select("paragraph", "family"), [(0, "proprietary"), (5_001, "MIT")]
    )
    assert collect_licenses(spark, model, [text])[0].families == ["MIT", "proprietary"]


def test_handles_null_empty_and_duplicate_input(spark, model):
    notice = "All rights reserved."
    rows = [(1, None), (2, ""), (3, notice), (3, notice), (None, notice)]
    docs_df = with_clashing_columns(table(spark, rows, "doc_id bigint, text string"))
    expected = [
        (1, "unknown"),
        (2, "unknown"),
        (3, "proprietary"),
        (None, "proprietary"),
    ]
    assert_same_rows(
        licenses.scan_licenses(docs_df, model).select("doc_id", "license"), expected
    )
    assert collect_licenses(spark, model, []) == []


def test_query_matches_declared_licenses_and_uses_native_plan(spark, sample_folder):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
        "proprietary": "rights reserved",
    }
    expected = [
        (
            row.doc_id,
            ",".join(
                family for family, marker in markers.items() if marker in row.text
            ),
        )
        for row in read_corpus(spark, sample_folder).collect()
    ]
    result_df = queries.license_families(spark, sample_folder)
    assert_same_rows(result_df.select("doc_id", "families"), expected)
    assert_native_plan(result_df)
