from collections import Counter

from remitlens.llm.licenses import scan_licenses
from tests.builders import get_executed_plan
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_prose,
    records,
    with_conflicting_columns,
)

BSD = """/* Copyright (c) 2020 Someone. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
NON_ENDORSEMENT_CLAUSE = " * The name may not be used to endorse or promote products\n * derived from this software.\n"
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 2 of the License, or
# (at your option) any later version.
#
# It is distributed WITHOUT ANY WARRANTY. See the GNU General Public License for details.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this.
The above copyright notice and this permission notice shall be included in all copies."""

CASES = [
    (f"{generate_prose(1)}\nReleased under the MIT License.", ["MIT"], "permissive"),
    (MIT, ["MIT"], "permissive"),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    ("Licenced under LGPLv2.1", ["LGPL-2.1-only"], "copyleft"),
    ("Subject to the Mozilla Public License, v. 2.0. Enjoy.", ["MPL-2.0"], "copyleft"),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    ("Creative Commons Attribution-ShareAlike 3.0", ["CC-BY-SA-3.0"], "copyleft"),
    ("© 2021 Someone. ALL RIGHTS\nRESERVED", ["All-Rights-Reserved"], "proprietary"),
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + NON_ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (NON_ENDORSEMENT_CLAUSE + BSD, ["BSD-2-Clause"], "permissive"),
    (
        "// SPDX-License-Identifier: (MIT OR GPL-2.0-or-later)\nint x;",
        ["GPL-2.0-or-later", "MIT"],
        "copyleft",
    ),
    ("SPDX-License-Identifier: Rare-1.0", ["Rare-1.0"], "unknown"),
    (
        "This is not licensed under the GPL. It is in the public domain.",
        ["Public-Domain"],
        "public_domain",
    ),
    ("Released under MIT.", ["MIT"], "permissive"),
    ("Distributed under the terms of Apache-2.0.", ["Apache-2.0"], "permissive"),
    ("Covered by the MPL 2.0.", ["MPL-2.0"], "copyleft"),
    ("Available under BSD 3-Clause terms.", ["BSD-3-Clause"], "permissive"),
    ("Install Apache 2 on the server.", [], "none"),
    ("The book was published by MIT Press.", [], "none"),
    ("Copyright 2020, published by the MIT Press.", [], "none"),
    ("Er kam mit der Apache. You need a driving licence and permission.", [], "none"),
    (f"{generate_prose(2, 40_000)} MIT license", ["MIT"], "permissive"),
    ("license " * 10_000 + "copyright " * 30_000, [], "none"),
    ("GPLv3 " + "GPL " * 20_000, ["GPL-3.0-only"], "copyleft"),
]


def test_detects_licenses_by_sentence_sequence(spark):
    docs_df = make_df(spark, [(n, text) for n, (text, _, _) in enumerate(CASES)])
    actual = sorted(records(scan_licenses(docs_df)), key=lambda row: row["doc_id"])
    assert [(row["licenses"], row["category"]) for row in actual] == [
        case[1:] for case in CASES
    ]
    assert actual[4]["sentence_ids"] == [
        "GPL-2.0",
        "LATER-VERSION",
        "NO-WARRANTY",
        "GPL",
    ]


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_executed_plan(
        scan_licenses(spark.range(9).selectExpr("id AS doc_id", "string(id) AS text"))
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_edge_case_rows_have_no_license(spark):
    actual = records(
        scan_licenses(with_conflicting_columns(make_df(spark, make_edge_case_rows())))
    )
    assert Counter(row["doc_id"] for row in actual) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all((row["licenses"], row["category"]) == ([], "none") for row in actual)
