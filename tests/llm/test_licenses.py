"""Tests for license detection. All copyright holders are fictional."""

import textwrap
from importlib.resources import files

from linkrank.llm.license_texts import ISC, MIT, known_licenses
from linkrank.llm.licenses import read_catalogue, scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_by_key

BSD_LICENSE_TEXT = next(
    text for name, text in known_licenses() if name == "BSD-3-Clause"
)


def run_license_scan(spark, rows, catalogue_df=None, **options):
    return collect_by_key(
        scan_licenses(documents(spark, rows), catalogue_df, **options)
    )


def test_matches_equivalent_license_texts_and_rejects_altered_terms(spark):
    commented = textwrap.indent(textwrap.fill(MIT, 37), " * ")
    respelled = MIT.replace("sublicense", "sub-licence").replace("HOLDERS", "OWNERS")
    bulleted = (
        BSD_LICENSE_TEXT.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace(" AND ", " & ")
    )
    cases = [
        (MIT, ["MIT"], True),
        (f"/* Copyright (c) 2031 Example Ltd.\n{commented}\n */", ["MIT"], True),
        ("© Nobody\r\n" + respelled.upper().replace('"', "”"), ["MIT"], True),
        (bulleted, ["BSD-3-Clause"], True),
        (
            f"{generate_text(0, 50_000)}\n{ISC}\nAll rights reserved.",
            ["ISC", "All-Rights-Reserved"],
            False,
        ),
        ("Some words.\nLicenced under CC BY-NC 4.0", ["CC-BY-NC-4.0"], False),
        ("code\n// SPDX-License-Identifier: Apache-2.0\ncode", ["Apache-2.0"], False),
        (MIT.replace("free of charge", "for a fee"), [], False),
        (MIT[:-20], [], False),
        ("It was never released under the MIT License.", [], False),
        ("All rights", [], False),
        ("reserved.", [], False),
        *[(text, [], False) for text in EDGE_CASE_TEXTS],
    ]
    rows = [(i, text) for i, (text, _, _) in enumerate(cases)]
    actual = run_license_scan(spark, [*rows, rows[0], (None, ISC)], block_entries=8000)
    for i, (_, names, is_full_match) in enumerate(cases):
        assert actual[i][1:] == (
            next(iter(names), None),
            sorted(names),
            is_full_match,
        ), i
    assert actual[0][0] == actual[1][0] == actual[2][0] != actual[7][0]
    assert actual[None][1] == "ISC"


def test_default_catalogue_detects_full_license_texts(spark):
    names = [
        "Apache-2.0",
        "GPL-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.0",
        "LGPL-2.1",
        "LGPL-3.0",
    ]
    names += ["GFDL-1.2", "GFDL-1.3", "MPL-1.1", "MPL-2.0", "Unlicense"]
    names += ["CC0-1.0", "CC-BY-3.0", "CC-BY-SA-3.0", "CC-BY-SA-4.0"]
    license_dir = files("linkrank.llm") / "full_licenses"
    texts = {
        name: (license_dir / f"{name}.txt").read_text(encoding="utf-8")
        for name in names
    }
    apache = texts["Apache-2.0"]
    cases = [
        *[(text, name, True) for name, text in texts.items()],
        *[
            (textwrap.indent(text.upper(), "# "), name, True)
            for name, text in texts.items()
        ],
        *[
            (f"{generate_text(0, 30)}\n{text}\n{generate_text(1, 30)}", name, False)
            for name, text in texts.items()
        ],
        (apache.partition("APPENDIX")[0], "Apache-2.0", True),
        (
            apache.replace("[yyyy] [name of copyright owner]", "2031 Nobody"),
            "Apache-2.0",
            True,
        ),
        (texts["Unlicense"].replace("Anyone is free", "Nobody is free"), None, False),
    ]
    actual = run_license_scan(
        spark, [(i, text) for i, (text, _, _) in enumerate(cases)]
    )
    assert [(actual[i][1], actual[i][3]) for i in sorted(actual)] == [
        case[1:] for case in cases
    ]


def test_custom_catalogue_and_empty_inputs(spark, tmp_path):
    for name in ("Second", "First"):
        (tmp_path / f"{name}.txt").write_text("Do as you please,\nbut be kind.")
    catalogue_df = read_catalogue(spark, str(tmp_path))
    rows = [(1, "DO AS YOU PLEASE BUT BE KIND"), (2, MIT)]
    actual = run_license_scan(spark, rows, catalogue_df)
    assert [actual[1][1:], actual[2][1:]] == [
        ("First", ["First", "Second"], True),
        (None, [], False),
    ]
    assert run_license_scan(spark, [], catalogue_df) == {}
    assert run_license_scan(spark, rows, catalogue_df.limit(0))[1][1] is None
