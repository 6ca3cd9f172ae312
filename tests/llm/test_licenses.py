import random
import textwrap

import pytest

from ratingflow.llm.license_templates import ALL_RIGHTS_RESERVED, HEADERS, TEMPLATES
from ratingflow.llm.licenses import (
    UNRECOGNIZED,
    TemplateIndex,
    extract_candidate_notices,
    scan_licenses,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    create_documents_df,
    generate_random_text,
    with_clashing_columns,
)

FILES_SCHEMA = "repo string, path string, text string"
INDEX = TemplateIndex(TEMPLATES)


def identify_license(text: str) -> str | None:
    return (INDEX.identify(extract_candidate_notices(text), 0.7) or [None])[0]


@pytest.mark.parametrize("spdx_id", HEADERS)
def test_identifies_rewrapped_header_comment_after_copyright_line(spdx_id):
    # The copyright holder is fictional.
    lines = [
        "Copyright 2020 Example Widgets. All rights reserved.",
        "",
        *textwrap.wrap(HEADERS[spdx_id], 70),
    ]
    assert (
        identify_license(
            "\n".join(f" * {line}" for line in lines) + "\n\nint main() {}"
        )
        == spdx_id
    )


@pytest.mark.parametrize(
    ("notice", "spdx_id"),
    [
        ("This library is released under the MIT licence.", "MIT"),
        ("Text is licensed under CC-BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("Distributed under the GNU General Public License version 2.", "GPL-2.0"),
        ("\nGNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n", "GPL-3.0"),
        ("\n# SPDX-License-Identifier: Apache-2.0\n", "Apache-2.0"),
        ("All rights reserved.", ALL_RIGHTS_RESERVED),
        ("The pilot lost the license after a storm.", None),
        ("Licensed under terms that you may ask us for.", None),
        ("This work is licensed under the Wobbly License.", None),
        ("The license.", None),
    ],
)
def test_identifies_notice_embedded_in_long_line(notice, spdx_id):
    filler = generate_random_text(random.Random(4), 2000)
    assert identify_license(f"{filler}. {notice} {filler}") == spdx_id


def test_cosine_similarity_weights_terms_by_license_level_idf():
    index = TemplateIndex([("A", "same"), ("A", "rare"), ("B", "same")])
    rare_idf = 1.6931471806
    assert index.nearest("same rare") == (
        "A",
        pytest.approx(rare_idf / (rare_idf**2 + 2) ** 0.5),
        2,
    )


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_files_inherit_license_from_nearest_ancestor_directory(request, session):
    isc_text = "x = 1\n" * 200_000 + "Released under the ISC License."
    cases = [
        ("r", "LICENSE", HEADERS["MIT"], "MIT", "LICENSE", False),
        *[("r", "src/deep/a.py", "pass", "MIT", "LICENSE", True)] * 30,
        ("r", "src/own.py", isc_text, "ISC", "src/own.py", False),
        ("r", "src/license.py", "", "MIT", "LICENSE", True),
        (
            "r",
            "lib/COPYING.txt",
            HEADERS["GPL-3.0"],
            "GPL-3.0",
            "lib/COPYING.txt",
            False,
        ),
        ("r", "lib/LICENSE-MIT", HEADERS["MIT"], "MIT", "lib/LICENSE-MIT", False),
        ("r", "./lib//x/b.c", None, "GPL-3.0", "lib/COPYING.txt", True),
        ("r", "library/c.c", "", "MIT", "LICENSE", True),
        (
            "r",
            "lib/odd/licence",
            "Ask us first.",
            UNRECOGNIZED,
            "lib/odd/licence",
            False,
        ),
        ("r", "lib/odd/d.c", "", UNRECOGNIZED, "lib/odd/licence", True),
        ("r", "", "", "MIT", "LICENSE", True),
        ("r", None, "", None, None, None),
        ("other", "src/a.py", "pass", None, None, None),
        (None, "LICENSE", HEADERS["ISC"], "ISC", "LICENSE", False),
        (None, "a.py", "pass", None, None, None),
    ]
    files_df = create_documents_df(
        request.getfixturevalue(session), [case[:3] for case in cases], FILES_SCHEMA
    )
    result_df = scan_licenses(
        with_clashing_columns(files_df, "license", "folder", "evidence")
    )
    assert_same_rows(
        result_df.select(
            "repo", "path", "folder", "license", "evidence_path", "is_inherited"
        ),
        [(*case[:2], "mine", *case[3:]) for case in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [], FILES_SCHEMA)).collect() == []
