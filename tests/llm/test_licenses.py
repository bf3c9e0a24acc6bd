"""Tests for licence detection on notices with fictional copyright holders."""

from loomstat.llm.license_rules import LicenseRule
from loomstat.llm.licenses import LicenseScanner
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    random_text,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

COPYRIGHT_NOTICE = " * Copyright (c) 2019 Example Owner\n * All rights reserved.\n *\n"
BSD_GRANT = (
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that the following conditions are met:\n"
)
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice and this list.\n"
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above copyright\n *    notice and this list.\n"
BSD_ENDORSEMENT_CLAUSE = " * 3. Neither name may be used to endorse or promote products\n *    derived from this software.\n"
MIT = (
    "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this software to use it,"
    " subject to the following conditions:\n#\n# The above copyright notice and this permission notice shall be\n"
    "# included in all copies."
)
GPL_NOTICE = (
    "// You can redistribute it under the terms of the GNU General\r\n// Public Licence as published by the Free"
    " Software Foundation; either version 2 of the License, or\r\n// (at your option) any later version."
)

CASES = [
    (
        COPYRIGHT_NOTICE
        + BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        COPYRIGHT_NOTICE + BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE,
        ["BSD-2-Clause", "BSD-3-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE, [], "unrecognised"),
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + "A licence fee is due.\n" + BSD_BINARY_CLAUSE,
        [],
        "unrecognised",
    ),
    (COPYRIGHT_NOTICE, ["LicenseRef-All-Rights-Reserved"], "reserved"),
    (MIT, ["MIT"], "permissive"),
    (f"{MIT}\nReleased under the MIT License.", ["MIT"], "permissive"),
    (GPL_NOTICE, ["GPL-2.0-or-later"], "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "Available under the GNU Lesser General Public License v2.1",
        ["LGPL-2.1-only"],
        "copyleft",
    ),
    (
        "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "int main();\n// SPDX-License-Identifier: AGPL-3.0-or-later\nint x;",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    (
        "Licensed under the Apache License, Version 2.0. Photo under CC BY-NC 4.0.",
        ["Apache-2.0", "CC-BY-NC-4.0"],
        "non_commercial",
    ),
    (
        "Under a Creative Commons Attribution-ShareAlike 3.0 licence",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("Dedicated to the public domain.", ["LicenseRef-Public-Domain"], "public_domain"),
    ("This is not licensed under the MIT License.", [], "unrecognised"),
    ("They studied under MIT professors.", [], "none"),
    (
        f"{random_text('long', 200_000)}\n{'-' * 100_000}\nLICENSED UNDER CC BY 4.0",
        ["CC-BY-4.0"],
        "permissive",
    ),
    ("", [], "none"),
    (None, [], "none"),
    (None, [], "none"),
]


def test_detects_licences_by_sentence_sequence():
    scanned_df = LicenseScanner().scan(
        add_conflicting_columns(documents(text for text, *_ in CASES))
    )
    assert collect_sorted_rows(
        scanned_df, "doc_id", "licenses", "license_category"
    ) == [(n, *case[1:]) for n, case in enumerate(CASES)]
    assert conflicting_columns_preserved(
        scanned_df
    ) and "Python" not in get_physical_plan(scanned_df)


def test_supports_custom_sentence_patterns_and_rules():
    rules = [LicenseRule("House", "reserved", "lend give_back")]
    scanner = LicenseScanner(
        {"lend": "may borrow", "give_back": "^return it$"}, rules, ["borrow", "return"]
    )
    scanned_df = scanner.scan(
        documents(["You may borrow this. It is blue. Return it! Borrowers beware."])
    )
    assert collect_sorted_rows(scanned_df.drop("text")) == [
        (0, ["lend", "give_back", "unknown"], ["House"], "reserved")
    ]
