"""Licences told apart by canonical digests."""

from kirana.llm import licenses
from kirana.llm.license_texts import FULL_TEXTS

SCHEMA = "doc_id long, text string, license string"


def test_spelling_case_and_copyright_lines_do_not_matter(spark):
    mit = "Copyright (c) 2020 Somebody\n" + FULL_TEXTS["MIT"].replace("\n", "  ").upper().replace("SUBLICENSE", "SUBLICENCE")
    isc = "some words before\n\n" + FULL_TEXTS["ISC"].replace(",", "").strip().replace("\n\n", "\n") + "\n\nafter"
    rows = [(1, mit), (2, isc), (3, "text\nReleased under the MIT Licence!\nmore"), (4, FULL_TEXTS["MIT"][:-50]),
            (5, "Licensed under CC BY-NC 4.0."), (6, None), (7, ""), (8, "Copyright 2001"), (9, "under the MIT License we went"),
            (None, "licensed under the apache license version 2.0"), (3, "LICENSED UNDER THE MIT LICENSE"),
            (10, "line\n" * 100_000 + "SPDX-License-Identifier: GPL-3.0")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = {(r.doc_id, r.license, r.whole_text) for r in licenses.find_licenses(docs).collect()}
    assert got == {(1, "MIT", True), (2, "ISC", False), (3, "MIT", True), (5, "CC-BY-NC-4.0", True),
                   (None, "Apache-2.0", True), (10, "GPL-3.0", False)}
    assert licenses.find_licenses(docs.limit(0)).collect() == []


def test_licence_files_alone_and_inside_longer_texts(spark):
    titles = {"MIT": "The MIT License (MIT)", "ISC": "ISC License", "0BSD": "BSD Zero Clause License", "Zlib": "zlib License"}
    rows, want = [], set()
    for i, (licence, title) in enumerate(titles.items()):
        file = f"{title}\n\nCopyright (c) 2020 Somebody\n{FULL_TEXTS[licence]}"
        rows += [(i, file), (10 + i, f"A tool.\n\nIt has parts.\n\n{file}\n\nSee also:\n\nthe manual"),
                 (20 + i, file.replace("software", "hardware").replace("SOFTWARE", "HARDWARE"))]
        want |= {(i, licence, True), (10 + i, licence, False)}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in licenses.find_licenses(docs).collect()} == want


def test_longer_licences_in_full_and_without_their_frame(spark):
    bodies = {"GPL-2.0": ("Preamble", "END OF TERMS"), "GPL-3.0": ("Preamble", "END OF TERMS"),
              "Apache-2.0": ("TERMS AND", "END OF TERMS"), "MPL-2.0": ("1. Definitions", "Exhibit A - "),
              "CC0-1.0": ("Statement of", None), "LGPL-3.0": ("This version", None), "BSD-3-Clause": ("Redist", None),
              "CC-BY-SA-4.0": ("Section 1 ", "Creative Commons is not a party")}
    rows, want = [], set()
    for i, (licence, (start, end)) in enumerate(bodies.items()):
        text = FULL_TEXTS[licence]
        body = text[text.index(start): text.index(end) if end else None]
        rows += [(i, text), (10 + i, f"About this tool\n\n{' '.join(body.split())}\n\nThanks")]
        want |= {(i, licence, True), (10 + i, licence, False)}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in licenses.find_licenses(docs).collect()} >= want


def test_licences_have_digests_of_their_own():
    owners = {}
    for licence, text in licenses.known_texts():
        assert owners.setdefault(licenses.parts_of(text)[0], licence) == licence


def test_every_notice_line_of_a_table_is_found(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    lines = docs.selectExpr("doc_id", "explode(split(text, '\n')) AS line")
    want = {r.doc_id for r in lines.where("line RLIKE '(?i)^(this work is )?(licensed|released) under .*[0-9e]\\\\.$'").collect()}
    got = {r.doc_id for r in licenses.find_document_licenses(spark, data_dir).collect()}
    assert want and want <= got
