"""Test license detection based on hashes of normalized text."""

import random
import re
import textwrap

from slopewise.llm.known_licenses import APACHE_HEADER, MIT, iter_license_texts
from slopewise.llm.licenses import scan_licenses
from slopewise.session import create_small_df
from tests.llm.corpus import frame, make_edge_case_rows, prose, with_conflicting_columns
from tests.support import rows


def test_each_known_text_matches_only_its_own_license(spark):
    licenses = list(iter_license_texts())
    result_df = scan_licenses(
        frame(spark, [(n, text) for n, (_, text) in enumerate(licenses)])
    )
    expected = [(n, [license_id]) for n, (license_id, _) in enumerate(licenses)]
    doc_matches_df = result_df.selectExpr(
        "doc_id", "filter(matches, m -> m.scope = 'document').license_id"
    )
    assert rows(doc_matches_df) == expected


def test_ignores_formatting_but_not_wording_changes(spark):
    # The copyright holders are fictional.
    respelled = MIT.replace("sublicense", "sub-licence").replace("HOLDERS", "owners")
    commented = textwrap.indent(textwrap.fill(respelled.replace('"', "“"), 41), " * ")
    cases = {
        f"The MIT Licence\n\nCopyright (c) 2031 Ada Example\n© Example Ltd\n{commented}": [
            "MIT"
        ],
        MIT.upper().replace(" AND ", " & ").replace("\n", "\r\n"): ["MIT"],
        MIT.replace("The above copyright", "The above\ncopyright"): ["MIT"],
        APACHE_HEADER.replace("http:", "https:"): ["Apache-2.0"],
        "ｌｉｃｅｎｓｅｄ under CC-BY-NC 4.0": ["CC-BY-NC-4.0"],
        MIT.replace("free of charge", "for a fee"): [],
        MIT + "It shall be used for good.": [],
        "Not licensed under CC BY-NC 4.0.": [],
        "Copyright 2031 Ada Example\n---": [],
    }
    result_df = scan_licenses(frame(spark, list(enumerate(cases))))
    assert rows(result_df.select("doc_id", "license_ids")) == list(
        enumerate(cases.values())
    )


def test_locates_embedded_notices_and_edge_case_rows_have_no_matches(spark):
    notices = "All rights reserved.\n\nReleased under\nthe MIT License."
    text = f"{prose(1, 9)}\n{notices}\n\n{prose(2, 9)}"
    reserved = "LicenseRef-All-Rights-Reserved"
    expected = (
        None,
        [reserved, "MIT"],
        [(1, 1, reserved, "line"), (3, 4, "MIT", "paragraph")],
    )
    result_df = scan_licenses(
        with_conflicting_columns(
            frame(spark, [*make_edge_case_rows(), (None, text), (None, text)])
        )
    )
    assert rows(result_df) == rows(
        [expected, expected, *((doc[0], [], []) for doc in make_edge_case_rows())]
    )


def test_custom_and_empty_catalogs(spark):
    docs_df = frame(spark, [(1, "Do: WHAT you like!"), (2, "")])
    schema = "license_id string, text string"
    custom_licenses = [("b", "do what you like"), ("a", "Do what you like.")]
    custom_licenses += [("c", ""), ("d", None), (None, "do what you like")]
    result_df = scan_licenses(
        docs_df, create_small_df(spark, custom_licenses * 2, schema)
    )
    assert rows(result_df.select("doc_id", "license_ids")) == [(1, ["a", "b"]), (2, [])]
    assert rows(scan_licenses(docs_df, create_small_df(spark, [], schema))) == [
        (1, [], []),
        (2, [], []),
    ]
    assert scan_licenses(frame(spark, [])).collect() == []


def test_strips_copyright_statements_and_keeps_rest_of_line(spark):
    # The copyright holders and code snippets are fictional.
    cases = {
        f"Copyright Ann Example and contributors\n{MIT}": "MIT",
        f"Copyright (c) 2020 Ann. {' '.join(MIT.split())}": "MIT",
        "Copyright 2020 Ann. Licensed under the MIT License.": "MIT",
        "© 2020 Dr. A. B. Example <a@example.org>. Licensed under CC0.": "CC0-1.0",
        MIT.replace(" COPYRIGHT HOLDERS", "\nCopyright Holders"): "MIT",
        f"{APACHE_HEADER}\nimport os": "Apache-2.0",
        f"x = 1\n{textwrap.indent(APACHE_HEADER.strip(), '// ')}\nimport os": "Apache-2.0",
    }
    result_df = scan_licenses(frame(spark, list(enumerate(cases))))
    assert [row[1] for row in rows(result_df)] == [
        [license_id] for license_id in cases.values()
    ]


def test_matches_brute_force_search_over_line_ranges(spark):
    rng = random.Random(0)
    catalog = {"one": "ab", "two": "ab ba ab", "three": "ba ba ab ab ba"}
    texts = [
        "".join(rng.choices(["aB", "ba,", "\n", "\n", " "], k=25)) for _ in range(300)
    ]

    def find_matches(text):
        lines = [
            re.sub(r"\W", "", line.lower()) for line in ["", *text.split("\n"), ""]
        ]
        nonempty_indices = [i for i, line in enumerate(lines) if line]
        return sorted(
            (first - 1, last - 1, license_id)
            for first in nonempty_indices
            for last in nonempty_indices
            for license_id, license_text in catalog.items()
            if first == last or not lines[first - 1] + lines[last + 1]
            if "".join(lines[first : last + 1]) == license_text.replace(" ", "")
        )

    licenses_df = create_small_df(
        spark, catalog.items(), "license_id string, text string"
    )
    actual = rows(scan_licenses(frame(spark, list(enumerate(texts))), licenses_df))
    assert [[match[:3] for match in row[2]] for row in actual] == list(
        map(find_matches, texts)
    )
    assert {license_id for row in actual for license_id in row[1]} == set(catalog)
