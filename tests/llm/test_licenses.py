import random
import re
from collections import Counter

import pytest

from starsift.llm.license_notices import GNU_NAMES, GNU_NOTICE, PHRASES, TEMPLATES
from starsift.llm.licenses import LicenseScan
from starsift.llm.queries import license_labels
from tests.llm.corpora import (
    make_docs_df,
    ascii_lower,
    generate_text,
    read_rows,
    with_edge_case_rows,
)
from tests.support import collect_sorted_rows


def tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def runs(words, width):
    return list(zip(*(words[offset:] for offset in range(width))))


@pytest.mark.parametrize(
    "percent, width, n_kinds", [(60, 1, 80), (100, 1, 80), (75, 3, 4)]
)
def test_template_matches_equal_brute_force(spark, percent, width, n_kinds):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(n_kinds)]
    weights = [1 / (i + 3) for i in range(n_kinds)]
    templates = [
        (f"t{i}", " ".join(rng.choices(vocabulary, weights, k=rng.randint(width, 14))))
        for i in range(12)
    ]
    rows = with_edge_case_rows(
        [
            ", ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 150)))
            for _ in range(60)
        ]
    )
    scan = LicenseScan(
        make_docs_df(spark, rows), templates, percent=percent, width=width
    )

    expected = Counter()
    for doc_id, text in rows:
        words = tokens(text)
        for start in range(0, max(len(words) - scan.stride, 1), scan.stride):
            for template_id, (label, template) in enumerate(templates):
                template_ngrams = set(runs(tokens(template), width))
                overlap = len(
                    template_ngrams.intersection(
                        runs(words, width)[start : start + 2 * scan.stride]
                    )
                )
                if 100 * overlap >= percent * len(template_ngrams):
                    expected[
                        doc_id,
                        start,
                        template_id,
                        label,
                        overlap / len(template_ngrams),
                    ] += 1
    assert len(expected) > 50
    assert Counter(collect_sorted_rows(scan.matches())) == expected


def test_labels_notices_regardless_of_position_and_formatting(spark):
    filler = generate_text(random.Random(1), 100_000)
    misquoted = "Redistribution and use in source and binary form, with or without modification, are permitted"
    expected = {
        None: ([], 0),
        filler + " Licensed under\nCC BY-NC 4.0.": (["cc-by-nc"], 1),
        "LICENSED UNDER CC-BY 4.0": (["cc-by"], 1),
        misquoted: (["bsd"], 9 / 12),
        "the apache_license, or an MIT license": (["apache", "mit"], 0),
        "a permit license, mité license and mit": ([], 0),
        "license to drive": ([], 0),
    }
    docs = make_docs_df(spark, [*enumerate(expected), (2, "LICENSED UNDER CC-BY 4.0")])
    summary = LicenseScan(docs.coalesce(1).sortWithinPartitions("doc_id")).summary()
    actual = [(row.doc_id, (row.labels, row.score)) for row in summary.collect()]
    assert sorted(actual) == sorted(
        [*enumerate(expected.values()), (2, (["cc-by"], 1))]
    )


def find_phrases(text):
    words = tokens(text)
    labels = {tuple(phrase.split()): label for phrase, label in PHRASES.items()}
    return sorted(
        (pos, labels[ngram])
        for n in (2, 3)
        for pos, ngram in enumerate(runs(words, n))
        if ngram in labels
    )


def get_license_labels(spark, texts):
    summary = LicenseScan(make_docs_df(spark, list(enumerate(texts)))).summary()
    return dict(
        zip(
            texts, (",".join(row.labels) for row in summary.orderBy("doc_id").collect())
        )
    )


def test_distinguishes_similar_licenses_and_ignores_unrelated_text(spark):
    expected = {
        "Licensed under CC BY-ND 4.0": "cc-by-nd",
        "Licensed under a Creative Commons Attribution-NoDerivatives License": "cc-by-nd",
        "Licensed under CC BY-NC-ND 4.0": "cc-by-nc-nd",
        "Licensed under CC BY-NC 3.0, and enlarged by 4.0 percent": "cc-by-nc",
        "Creative Commons Attribution-Non-Commercial 2.5 licence": "cc-by-nc",
        "Creative Commons Attribution-Noncommercial-Share Alike 3.0 United States License": "cc-by-nc-sa",
        "Creative Commons Attribution-NoDerivs-NonCommercial 1.0 (CC BY-ND-NC 1.0)": "cc-by-nc-nd",
        "Creative Commons Attribution 4.0 International": "cc-by",
        "SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by-sa",
        "SPDX-License-Identifier: GPL-3.0-only": "gpl",
        "SPDX-License-Identifier: AGPL-3.0-or-later": "agpl",
        "SPDX-License-Identifier: MIT AND GPL-2.0-or-later": "gpl,mit",
        "SPDX-License-Identifier: LicenseRef-Proprietary": "",
        "This program " + GNU_NOTICE.format(GNU_NAMES["gpl"]): "gpl",
        "This program " + GNU_NOTICE.format(GNU_NAMES["agpl"]): "agpl,gpl",
        "This Source Code Form is subject to the terms of the Example Proprietary License": "",
        "The MIT lab released a study of drivers under 21 who lost a license.": "",
        "Under the license, the Apache helicopter version 2.0 is licensed for export.": "",
        "Creative people in the commons give attribution under a license. Send a cc by mail by 4.0 pm.": "",
    }
    assert get_license_labels(spark, list(expected)) == expected


def test_labels_urls_titles_spdx_expressions_and_added_restrictions(spark):
    expected = {
        '<a rel="license" href="https://creativecommons.org/licenses/by-nc-nd/4.0/">': "cc-by-nc-nd",
        "https://creativecommons.org/licenses/by-nc/2.0/deed.en": "cc-by-nc",
        "http://creativecommons.org/licenses/by/3.0/": "cc-by",
        "https://www.gnu.org/licenses/agpl-3.0.html": "agpl",
        "Attribution-NonCommercial-ShareAlike 4.0 International": "cc-by-nc-sa",
        "Attribution-NonCommercial 4.0 International": "cc-by-nc",
        "SPDX-License-Identifier: Apache-2.0 AND GPL-2.0": "apache,gpl",
        "SPDX-License-Identifier: (MIT AND MPL-2.0)": "mit,mpl",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "apache,mit",
        '{"license": "LGPL-2.1+"}': "lgpl",
        '"Commons Clause" License Condition v1.0. License: Apache 2.0': "apache,commons-clause",
        "Business Source License 1.1": "busl",
        "The site runs under Apache 2.0, and its attribution model has version 4.0.": "",
        "https://example.org/licenses/by-state/": "",
    }
    assert get_license_labels(spark, list(expected)) == expected


def test_negation_suppresses_template_matches_but_not_phrase_matches(spark):
    expected = {
        "This work is not licensed under CC BY 4.0.": "",
        "It is no longer available under a Creative Commons Attribution-ShareAlike 3.0 License.": "",
        "NOT released under the terms of the Mozilla Public License.": "",
        "The text is not licensed under CC BY 4.0 but under CC BY-NC 4.0.": "cc-by-nc",
        "Licensed under CC BY-SA 4.0. The logo is not licensed under CC BY-SA 4.0.": "cc-by-sa",
        "It is not licensed under the MIT License.": "mit",
        "It is not only licensed under CC BY-ND 4.0.": "cc-by-nd",
    }
    assert get_license_labels(spark, list(expected)) == expected


def test_trailing_negation_does_not_affect_next_document(spark):
    docs = (
        make_docs_df(spark, [(1, "not licensed under"), (2, "CC BY 4.0")])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert collect_sorted_rows(
        LicenseScan(docs).summary().select("doc_id", "labels")
    ) == [(1, []), (2, ["cc-by"])]


def test_template_labels_are_exact_regardless_of_block_boundaries(spark):
    boundary_templates = [
        ("cc-by-nc-nd", "CC BY-NC-ND 4.0"),
        *(entry for entry in TEMPLATES if len(entry[1]) > 90),
    ]
    cases = [
        *TEMPLATES,
        *(
            (label, "x " * n + text + " y" * 99)
            for label, text in boundary_templates
            for n in range(99)
        ),
    ]
    expected = {
        text: ",".join(sorted({label, *dict(find_phrases(text)).values()}))
        for label, text in cases
    }
    assert get_license_labels(spark, list(expected)) == expected


@pytest.mark.parametrize("corpus", ["data_dir", "awkward_corpus"])
def test_phrase_detection_matches_python_reference(spark, request, corpus):
    def build_expected_row(doc):
        matches = dict(find_phrases(doc["text"]))
        bounds = min(matches, default=None), max(matches, default=None)
        return (
            doc["doc_id"],
            len(tokens(doc["text"])),
            len(matches),
            *bounds,
            ",".join(sorted(set(matches.values()))),
        )

    folder = request.getfixturevalue(corpus)
    assert [
        row[:6] for row in collect_sorted_rows(license_labels(spark, folder))
    ] == sorted(map(build_expected_row, read_rows(folder)))


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="need words"):
        LicenseScan(make_docs_df(spark, []), [("none", "...")])
