"""The copyright holders here are made up for the tests."""

from __future__ import annotations

import re
import textwrap
from collections import Counter

from cardwatch.llm import licence_texts
from cardwatch.llm.licences import read_catalogue, scan_licences
from tests.llm.support import documents, make_edge_case_rows
from tests.support.plans import get_query_plan
from tests.support.tables import make_df

MIT = licence_texts.MIT
BSD = licence_texts.THREE_CLAUSE_BSD
CASES = {
    MIT: [(2, "document", "MIT")],
    f"MIT License\r\n\r\nCopyright (c) 2020 A. Person\r\n{MIT}": [
        (1, "document", "MIT")
    ],
    textwrap.indent(textwrap.fill(MIT.upper(), 23), " * "): [(1, "document", "MIT")],
    MIT.replace("sublicense", "sub-licence").replace(" and ", " & "): [
        (2, "document", "MIT")
    ],
    "© 1999 Example Ltd.\nAll rights reserved."
    + re.sub(r"\d\.", "-", BSD.replace("copyright holder", "copyright\nowner")): [
        (2, "document", "BSD-3-Clause")
    ],
    f"About\n{licence_texts.MOZILLA_NOTICE}\nMore": [(3, "paragraph", "MPL-2.0")],
    "Text.\nLicenced under CC BY-NC 4.0!\nreleased under the GPLv3\nAll rights reserved.": [
        (2, "line", "CC-BY-NC-4.0"),
        (3, "line", "GPL-3.0"),
        (4, "line", "LicenseRef-All-Rights-Reserved"),
    ],
    "// SPDX-License-Identifier: Apache-2.0\nint x;": [(1, "line", "Apache-2.0")],
    MIT.replace("free of charge", "for a fee"): [],
    f"{MIT}Only for private use.": [],
    "This is not released under the MIT License.": [],
    "Copyright 2020 A. Person": [],
}


def findings(result_df):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.findings))) for row in result_df.collect()
    )


def test_matching_tolerates_formatting_but_not_wording_changes(spark, either_scale):
    docs = documents(spark, [*enumerate(CASES), (0, MIT), *make_edge_case_rows()])
    expected = [
        *enumerate(CASES.values()),
        (0, CASES[MIT]),
        *((n, []) for n, _ in make_edge_case_rows()),
    ]
    result_df = scan_licences(docs)
    assert findings(result_df) == Counter(
        (doc_id, tuple(matches)) for doc_id, matches in expected
    )
    assert not re.search("Python|Pandas|MapInArrow", get_query_plan(result_df))


def test_custom_catalogue_handles_duplicate_blank_and_null_entries(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Share it\nkindly.")
    edge_cases = [
        ("Twin", "share it, kindly"),
        ("Twin", "Share it kindly"),
        ("Blank", "."),
        (None, "a"),
    ]
    extra_entries_df = make_df(
        spark, "licence STRING, text STRING", [*edge_cases, ("Null", None)]
    )
    docs = documents(spark, [(1, "SHARE IT KINDLY"), (2, ""), (3, "a"), (4, MIT)])
    result_df = scan_licences(
        docs, read_catalogue(spark, str(tmp_path)).union(extra_entries_df)
    )
    licences = {row.doc_id: row.licences for row in result_df.collect()}
    assert licences == {1: ["Own-1.0", "Twin"], 2: [], 3: [], 4: []}
