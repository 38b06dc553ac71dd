"""License notices that differ in a word get their own license only."""

import pytest

from deskrecon.llm import license_scan

NOTICES = {
    "licensed under CC BY 4.0": "cc-by,cc-by-4.0",
    "licensed under CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
    "This work is licensed under the GNU General Public License version 3": "gpl,gpl-3.0",
    "Licensed under the GNU Affero General Public License, version 3": "agpl-3.0",
    "This work is licensed under the\nGNU Lesser General\nPublic License version 3": "lgpl-3.0",
    "released under the Sony license": "",
    "released under the MIT license": "mit",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc-4.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License": "",
}


@pytest.mark.parametrize("before", ["", "Some text before it. " * 9, "\n"])
@pytest.mark.parametrize("notice", NOTICES)
def test_notice_gets_its_own_license(notice, before):
    index = license_scan.TemplateIndex({}, 0.8)
    assert license_scan.scan(before + notice + ". And more text.", index)[5] == NOTICES[notice]


def test_templates_match_their_own_license_only():
    index = license_scan.TemplateIndex({}, 0.8)
    for label, text in license_scan.TEMPLATES:
        found = set(index.wrapped_matches(text.encode().split())) | set(index.matches(set(text.encode().split())))
        assert found == {label}, text


def test_licensed_documents_table(spark, tmp_path):
    rows = [(1, "Released under the MIT License"), (2, None), (3, ""), (None, "released under the\nmit license"), (1, "x")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = license_scan.licensed_documents(spark, str(tmp_path)).collect()
    assert sorted((r.n_words, r.n_base, r.labels) for r in got) == [(0, 0, ""), (0, 0, ""), (1, 0, ""), (5, 1, "mit"), (5, 1, "mit")]
