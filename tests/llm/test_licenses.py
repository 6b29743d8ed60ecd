"""Tests for license matching and inheritance. Files and copyright holders are fictional."""

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.support import random_text, with_conflicting_columns
from tests.support import table, collect_sorted_rows
from wavewarden.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from wavewarden.llm.licenses import UNKNOWN, scan_licenses

LICENSE_TEXTS = dict(reversed(TEMPLATES))
COPYRIGHT_NOTICE = "Copyright (c) 2031 Example Widgets. All rights reserved."


def files(spark, rows: list[tuple]):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return with_conflicting_columns(
        table(spark, "doc_id long, path string, text string", rows_with_ids)
    )


def make_file_with_header(text: str, comment_prefix: str) -> str:
    lines = [COPYRIGHT_NOTICE, "", *textwrap.wrap(text, 60)]
    return (
        "".join(f"{comment_prefix} {line}\n" for line in lines)
        + f"\n{random_text(1, 300)}"
    )


def test_detects_licenses_in_headers_and_notices(spark):
    cases = {
        make_file_with_header(LICENSE_TEXTS[name], " *"): name
        for name in ("MIT", "Apache-2.0", "ISC")
    }
    similar = (
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-3.0",
        "AGPL-3.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
    )
    cases |= {make_file_with_header(LICENSE_TEXTS[name], "#"): name for name in similar}
    cases |= {
        "// SPDX-License-Identifier: MPL-2.0\nint main() {}": "MPL-2.0",
        f"{COPYRIGHT_NOTICE} This code is released under the MIT licence.": "MIT",
        f"{random_text(2, 100_000)}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        COPYRIGHT_NOTICE: RIGHTS_RESERVED,
        "They lost their driving license under the bridge.": None,
        "License": None,
        random_text(3, 50): None,
    }
    actual = scan_licenses(
        files(spark, [(f"{n}.c", text) for n, text in enumerate(cases)])
    )
    assert [
        name for _, name in collect_sorted_rows(actual, "doc_id", "license")
    ] == list(cases.values())


def test_inherits_from_nearest_license_file(spark):
    mit = f"MIT License\n\n{COPYRIGHT_NOTICE}\n\n{LICENSE_TEXTS['MIT']}"
    gpl = LICENSE_TEXTS["GPL-3.0"]
    cases = [
        ("a/LICENSE.md", mit, "MIT", "license_file", "a/LICENSE.md"),
        ("a/src/deep/x.py", None, "MIT", "inherited", "a/LICENSE.md"),
        ("/a//y.py", "", "MIT", "inherited", "a/LICENSE.md"),
        ("a/license.py", "pass", "MIT", "inherited", "a/LICENSE.md"),
        ("a/src/own.py", LICENSE_TEXTS["ISC"], "ISC", "header", "a/src/own.py"),
        *[("a/vendor/COPYING", gpl, "GPL-3.0", "license_file", "a/vendor/COPYING")] * 2,
        *[("a/vendor/lib/z.c", "", "GPL-3.0", "inherited", "a/vendor/COPYING")] * 2,
        ("a/vendored/z.c", "", "MIT", "inherited", "a/LICENSE.md"),
        ("a/odd/LICENCE", "Ask us first.", UNKNOWN, "license_file", "a/odd/LICENCE"),
        ("a/odd/w.c", "", UNKNOWN, "inherited", "a/odd/LICENCE"),
        ("ab/v.c", "", None, None, None),
        (None, gpl, "GPL-3.0", "header", None),
        (None, None, None, None, None),
    ]
    actual = collect_sorted_rows(
        scan_licenses(files(spark, [case[:2] for case in cases]))
    )
    assert [row[2:5] for row in actual] == [case[2:] for case in cases]


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [("One", "license to use and use again"), ("Two", "license to sell")]
    text = "a license to use and to use"

    def count_terms(text: str) -> Counter:
        words = re.findall(r"\w+", text)
        return Counter([*words, *pairwise(words)])

    def unit_vector(text: str) -> dict:
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        vector = {
            term: (1 + math.log(n)) * (0.5 + math.log(3 / (1 + doc_freq[term])))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*vector.values())
            for term, weight in vector.items()
        }

    cosine = sum(
        w * unit_vector(text).get(t, 0) for t, w in unit_vector(templates[0][1]).items()
    )
    files_df = files(spark, [("LICENSE", text), ("a/b.c", "")]).selectExpr(
        "path", "text"
    )
    actual = scan_licenses(
        files_df.selectExpr("*", "bigint(NULL) AS doc_id"), templates, 0.1
    )
    expected = [(None, "One", pytest.approx(cosine))] * 2
    assert collect_sorted_rows(actual, "doc_id", "license", "similarity") == expected


def test_empty_input(spark):
    assert scan_licenses(files(spark, [])).count() == 0
