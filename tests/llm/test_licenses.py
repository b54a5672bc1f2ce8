"""Licences in made-up documents."""

from pathlib import Path

from reviewlake.llm import license_texts
from reviewlake.llm.license_scan import scan_licenses
from reviewlake.llm.license_texts import KNOWN


def test_whole_texts_and_notices(spark):
    mit = KNOWN[0][1]
    rows = [
        (1, "Copyright (c) 2020 Some One <a@b.example>\n\n" + mit),
        (2, mit.upper().replace(",", " ;").replace("COPYRIGHT HOLDERS", "COPYRIGHT OWNERS")),
        (3, "words\nlicenced under the APACHE licence -- version 2.0\nmore\nLicensed under CC BY-NC 4.0."),
        (4, mit + " and more"),
        (5, None),
        (6, ""),
        (6, "Released under the MIT License."),
        (None, "Copyright 2021 by me"),
        (7, "copyright law is a topic of its own"),
    ]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id int, text string, license string")
    got = {r.id: (r.text_license, r.notices, r.n_notices) for r in scan_licenses(df, "doc_id", "text").collect()}
    assert got[1][0] == got[2][0] == "MIT"
    assert got[3] == (None, ["Apache-2.0", "CC-BY-NC-4.0"], 2)
    assert got[4] == got[5] == got[None] == got[7] == (None, [], 0)
    assert got[6] == ("MIT", ["MIT"], 1)


def test_own_licenses_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "Use it\nwell.")], "doc_id int, text string")
    own = spark.createDataFrame([("House", "use IT, well"), ("Null", None)], "license string, text string")
    assert scan_licenses(df, "doc_id", "text", own).first().text_license == "House"
    assert scan_licenses(df, "doc_id", "text", own.limit(0)).first().text_license is None
    assert scan_licenses(df.limit(0), "doc_id", "text").count() == 0


def test_full_texts_with_and_without_title(spark):
    folder = Path(license_texts.__file__).with_name("licenses")
    rows = [(f.stem, f.read_text("utf-8")) for f in folder.glob("*.txt")]
    apache = dict(rows)["Apache-2.0"]
    terms = apache[apache.index("TERMS AND CONDITIONS FOR USE") : apache.index("APPENDIX")]
    gpl = dict(rows)["GPL-3.0-only"]
    rows += [("Apache-2.0", terms), ("GPL-3.0-only", gpl[gpl.index("Copyright (C)") :])]
    rows += [("MIT", f"{title}\n\nCopyright (c) 2020 Some One\n\n{KNOWN[0][1]}\n") for title in ("MIT License", "The MIT License (MIT)")]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id int, name string, text string")
    got = {r.id: r.text_license for r in scan_licenses(df, "doc_id", "text").collect()}
    assert got == {i: name for i, (name, _) in enumerate(rows)}
    assert {"Apache-2.0", "GPL-2.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0"} <= {name for name, _ in rows}
