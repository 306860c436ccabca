from reelwise.llm import jobs
from reelwise.llm.licences import scan_licences
from tests.llm.support import (
    make_documents_df,
    random_text,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import final_plan, collect_sorted

# The copyright holders in these notices are fictional.
BSD = """ * Copyright (c) 2020, Velmok Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary
 * forms, with or without modification, are permitted provided that these conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT = """ * 3. Neither the name of Velmok nor its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person\n# obtaining a copy. "
)
MIT_NOTICE = (
    "The copyright notice and this permission notice shall be included in all copies. "
)
GPL_HEADER = """This program is free software; you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation; either
version 2 of the License, or (at your option) any later version."""

CASES = [
    (BSD, ["BSD-2-Clause"], "permissive", False),
    (BSD + ENDORSEMENT, ["BSD-3-Clause"], "permissive", False),
    (MIT_GRANT + "Have fun. " + MIT_NOTICE, ["MIT"], "permissive", False),
    (MIT_NOTICE + MIT_GRANT, [], "none", True),
    (GPL_HEADER, ["GPL-2.0-or-later"], "copyleft", False),
    ("Released under GPLv3+", ["GPL-3.0-or-later"], "copyleft", False),
    (
        "Licenced under the GNU Lesser General Public Licence v3.",
        ["LGPL"],
        "weak-copyleft",
        False,
    ),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0",
        ["MIT", "Apache-2.0"],
        "permissive",
        False,
    ),
    ("Subject to the terms of the MPL, v. 2.0.", ["MPL-2.0"], "weak-copyleft", False),
    (
        "Available under Creative Commons Attribution-ShareAlike",
        ["CC-BY-SA"],
        "copyleft",
        False,
    ),
    ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA"], "non-commercial", False),
    (
        "ALL RIGHTS\nRESERVED. Released under MIT.",
        ["all-rights-reserved", "MIT"],
        "proprietary",
        False,
    ),
    ("This file is not licensed under the MIT License.", [], "none", True),
    ("Licensed under the Velmok License.", [], "none", True),
    ("They studied under a teacher at MIT and reserved a table.", [], "none", False),
    (
        random_text(200_000, 1) + "\nReleased under MIT." * 2,
        ["MIT"],
        "permissive",
        False,
    ),
]


def test_detects_licences_from_clause_order(spark):
    docs = make_documents_df(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)]
    )
    result = collect_sorted(scan_licences(docs))
    assert [row[2:] for row in result] == [case[1:] for case in CASES]
    assert result[0][1] == ["rights-reserved", "bsd-grant", "bsd-source", "bsd-binary"]


def test_edge_case_rows_have_no_licences_and_scan_uses_no_python_udfs(spark):
    result = scan_licences(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_documents()))
    )
    assert [row[1:] for row in collect_sorted(result)] == [
        ([], [], "none", False)
    ] * len(make_edge_case_documents())
    assert "Python" not in final_plan(result)


def test_corpus_licences_match_substring_search(spark, medium_dir):
    notices = {
        "GPL-3.0-only": "licensed under the GNU General Public License, version 3",
        "all-rights-reserved": "All rights reserved",
        "MIT": "Released under the MIT",
        "CC-BY-NC": "Licensed under CC BY-NC",
        "Apache-2.0": "Licensed under the Apache License, Version 2",
    }
    texts = dict(
        collect_sorted(
            jobs.read_table(spark, medium_dir, "documents"), "doc_id", "text"
        )
    )
    result = jobs.licence_scan(spark, medium_dir).collect()
    detected = {(row.doc_id, name) for row in result for name in row.licences}
    assert detected == {
        (doc_id, name)
        for doc_id in texts
        for name in notices
        if notices[name] in texts[doc_id]
    }
    assert {name for _, name in detected} == set(notices)
