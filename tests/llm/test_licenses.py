"""Test license matching and inheritance on synthetic repositories."""

import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import count_rows, random_sentence, uses_python_worker
from tests.support import make_df, collect_as_dict
from visitloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from visitloom.llm.licenses import (
    UNKNOWN_LICENSE,
    find_closest_templates,
    scan_licenses,
)

FILES_SCHEMA = "repo string, path string, text string"
MIT = f"MIT License\n\nCopyright (c) 2020 A. Person\n\n{TEMPLATES['MIT'][-1]}"


def comment_out(text):
    return "".join(f"# {line.strip()}\n" for line in text.splitlines())


def test_cosine_similarity_matches_dense_tfidf_reference(spark):
    templates = {
        "A": ["red green green", "blue"],
        "B": ["green black white"],
        "C": ["white white red pink"],
    }
    notices = [
        "red green",
        "white black black grey",
        "pink red white white",
        "blue grey grey",
        "grey",
    ]
    doc_freq = Counter(
        term for texts in templates.values() for term in set(" ".join(texts).split())
    )

    def compute_tfidf(text):
        counts = Counter(text.split())
        weights = {
            term: (1 + math.log(n)) * math.log(4 / (doc_freq[term] or 1))
            for term, n in counts.items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    matches = find_closest_templates(
        make_df(spark, "notice_id long, text string", enumerate(notices)), templates
    )
    matches = collect_as_dict(matches, "notice_id", "cosine", "license")
    assert matches.keys() == {0, 1, 2, 3}
    for notice_id in matches:
        cosine, name = max(
            (
                sum(
                    weight * compute_tfidf(text)[term]
                    for term, weight in compute_tfidf(notices[notice_id]).items()
                ),
                name,
            )
            for name, texts in templates.items()
            for text in texts
        )
        assert matches[notice_id] == (pytest.approx(cosine, abs=1e-6), name)


def test_detects_headers_and_notices_anywhere_in_file(spark):
    license_by_text = {
        f"{comment_out(texts[-1])}\nimport os": name
        for name, texts in TEMPLATES.items()
    }
    license_by_text |= {
        f"// SPDX-License-Identifier: {name}\nint x;": name
        for name in TEMPLATES
        if name != ALL_RIGHTS_RESERVED
    }
    license_by_text |= {
        f"{random_sentence(1, 100_000)}\nReleased under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        f"All rights reserved.\n\nCopyright 2020 Example\n{TEMPLATES['BSD-3-Clause'][-1]}": "BSD-3-Clause",
        "He lost his driving licence while he studied at MIT in Boston.": None,
        random_sentence(2, 50): None,
    }
    licenses_df = scan_licenses(
        make_df(
            spark,
            FILES_SCHEMA,
            [("r", f"{i}.py", text) for i, text in enumerate(license_by_text)],
        )
    )
    assert collect_as_dict(licenses_df, "path", "license") == {
        f"{i}.py": name for i, name in enumerate(license_by_text.values())
    }
    assert not uses_python_worker(licenses_df)


def test_detects_short_templates_as_standalone_headers(spark):
    license_by_text = {
        f"# {text}": name
        for name, texts in TEMPLATES.items()
        for text in texts
        if len(text) < 100
    }
    license_by_text |= {
        "Released under GPLv3": "GPL-3.0",
        "Available under CC-BY-NC 4.0": "CC-BY-NC-4.0",
        "Distributed under MPL 2.0": "MPL-2.0",
        "Released under MIT": "MIT",
        'version = "1.2"': None,
        "Mit Freunden.": None,
        "The 2nd.": None,
        "Of nd and with.": None,
    }
    licenses_df = scan_licenses(
        make_df(
            spark,
            FILES_SCHEMA,
            [
                (text, "x.py", f"{text}\n{random_sentence(1, 30)}")
                for text in license_by_text
            ],
        )
    )
    assert collect_as_dict(licenses_df, "repo", "license") == license_by_text


@pytest.mark.parametrize("min_cosine", [0.4, 0.8])
def test_scan_finds_all_matches_for_custom_templates(spark, min_cosine):
    rng = random.Random(1)
    vocabulary = "red green blue black white pink grey brown teal the".split()
    templates = {
        "A": ["red green green", "blue"],
        "B": ["green black white"],
        "C": ["white white red pink"],
    }
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 8))) for _ in range(400)]
    best_matches = find_closest_templates(
        make_df(spark, "notice_id long, text string", enumerate(texts)), templates
    ).collect()
    expected = {
        str(row.notice_id): row.license
        for row in best_matches
        if row.cosine >= min_cosine
    }
    files_df = make_df(
        spark, FILES_SCHEMA, [("r", str(i), text) for i, text in enumerate(texts)]
    )
    licenses_df = scan_licenses(files_df, templates, min_cosine).where(
        "license IS NOT NULL"
    )
    assert (
        len(expected) > 20
        and collect_as_dict(licenses_df, "path", "license") == expected
    )


def test_primary_license_takes_precedence_over_bundled_licenses(spark):
    clauses = (
        TEMPLATES["BSD-3-Clause"][-1]
        .replace("copyright holder", "Example Team")
        .replace(". ", ".\n\n")
    )
    bundled_license = (
        f"Name: helper\n\n{TEMPLATES['Apache-2.0'][1]}\n\n{TEMPLATES['Apache-2.0'][-1]}"
    )
    license_by_text = {
        f"Copyright 2020 Example Team\n\n{clauses}\n\n----\n\n{bundled_license}": "BSD-3-Clause",
        f"{MIT}\n\n{bundled_license}": "MIT",
        f"Terms\r\n=====\r\nAll rights reserved.\r\n-----\r\n{MIT}": "MIT",
        f"Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n{random_sentence(3, 500)}": "CC0-1.0",
        None: UNKNOWN_LICENSE,
    }
    licenses_df = scan_licenses(
        make_df(
            spark,
            FILES_SCHEMA,
            [(str(i), "LICENSE", text) for i, text in enumerate(license_by_text)],
        )
    )
    assert collect_as_dict(licenses_df, "repo", "license") == {
        str(i): name for i, name in enumerate(license_by_text.values())
    }


def test_files_inherit_from_nearest_license_file_in_same_repo(spark, tiny_slices):
    expected_by_file = {
        ("a", "LICENSE", MIT): ("MIT", "LICENSE", False),
        ("a", "src/deep/er/x.py", "code"): ("MIT", "LICENSE", True),
        ("a", "src/own.py", "# SPDX-License-Identifier: ISC"): (
            "ISC",
            "src/own.py",
            False,
        ),
        ("a", "src/license.py", None): ("MIT", "LICENSE", True),
        ("a", "lib/COPYING.txt", "GPLv2"): ("GPL-2.0", "lib/COPYING.txt", False),
        ("a", "./lib//z/y.c", ""): ("GPL-2.0", "lib/COPYING.txt", True),
        ("a", "library/y.c", ""): ("MIT", "LICENSE", True),
        ("a", "vendor/licence.md", "Ask us first."): (
            UNKNOWN_LICENSE,
            "vendor/licence.md",
            False,
        ),
        ("a", "vendor/v.js", "code"): (UNKNOWN_LICENSE, "vendor/licence.md", True),
        ("a", None, None): ("MIT", "LICENSE", True),
        ("b", "lib/y.c", "code"): (None, None, None),
        (None, "LICENSE-MIT", "MIT License"): ("MIT", "LICENSE-MIT", False),
        (None, "LICENSE-APACHE", "Apache License 2.0"): (
            "Apache-2.0",
            "LICENSE-APACHE",
            False,
        ),
        (None, "x", "code"): ("Apache-2.0", "LICENSE-APACHE", True),
    }
    expected_by_file |= {
        ("a", f"many/{i % 90}/{i}.txt", "text"): ("MIT", "LICENSE", True)
        for i in range(300)
    }
    rows = [*expected_by_file, *list(expected_by_file)[:2]]
    files_df = make_df(
        spark,
        f"{FILES_SCHEMA}, license string, directory string",
        [(*row, "extra", "extra") for row in rows],
    )
    licenses_df = scan_licenses(files_df, keep=["license", "directory"])
    expected = [("extra", *row[:2], *expected_by_file[row]) for row in rows]
    assert count_rows(
        licenses_df,
        "directory",
        "repo",
        "path",
        "license",
        "license_path",
        "is_inherited",
    ) == count_rows(expected)


def test_handles_empty_input(spark):
    assert scan_licenses(make_df(spark, FILES_SCHEMA, [])).collect() == []
