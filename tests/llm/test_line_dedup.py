"""Boilerplate by a site's own pages. All texts are made up."""

from tallyworks.llm.line_dedup import drop_boilerplate

SCHEMA = "doc_id long, text string, host string, keys string"


def test_lines_go_by_their_share_of_a_site(spark):
    rows = [(k, f"Menu \nown {k}\n\nphrase" if k < 40 else f"own {k}\nphrase", "a", "clash") for k in range(40)]
    rows += [(100 + k, f"own {k}\nMenu" if k < 8 else f"own {k}", "b", "clash") for k in range(100)]
    rows += [(300 + k, "copied page\nof two lines", "b", "clash") for k in range(90)]
    rows += [(400, None, "a", ""), (401, "", "a", ""), (402, "phrase", None, ""), (403, "phrase\n  Menu", "a", ""), (404, "line\n" * 50_000 + "Menu", "a", "")]
    found = {r.document.doc_id: r for r in drop_boilerplate(spark.createDataFrame(rows, SCHEMA), "host", share=0.1, least=5).collect()}
    assert len(found) == len(rows)
    assert found[3].text == "own 3\n" and found[3].dropped_lines == 2
    assert found[103].text == "own 3\nMenu"  # on 8 of 101 different pages only
    assert found[350].text == "copied page\nof two lines"  # copies count as one page
    assert found[400].text is None and found[401].text == "" and found[402].text == "phrase"
    assert found[403].text == "" and found[403].dropped_lines == 2
    assert found[404].dropped_lines == 1 and found[3].document["keys"] == "clash"


def test_passages_spread_over_sites_stay_on_one_page(spark):
    def line(name, words):
        return " ".join(f"{name}{k}" for k in range(words))

    def page(k, *lines):
        return (k, "\n".join([line(f"own{k}x", 70), *lines]), f"site{k % 50}", "")

    everywhere, thin, twice, short = line("a", 15), line("b", 60), line("c", 60), line("d", 6)
    unspaced = "".join(chr(0x4E00 + k) for k in range(60))
    rows = [page(k, *[everywhere] * (k < 50), *[thin] * (k % 40 == 0), *[twice] * (k in (7, 8)), *[unspaced] * (k in (17, 18)), *[short] * (k < 50)) for k in range(400)]
    # Two near copies: all but one of their lines are the same.
    rows += [(1000 + k, "\n".join([line("e", 60), line("f", 60), line(f"g{k}x", 20)]), "site1", "") for k in range(2)]
    found = {r.document.doc_id: r.text.split("\n") for r in drop_boilerplate(spark.createDataFrame(rows, SCHEMA), "host").collect()}
    for passage in (everywhere, thin, twice, unspaced):
        assert sum(passage in lines for lines in found.values()) == 1
    assert sum(short in lines for lines in found.values()) == 50
    assert all(line(f"own{k}x", 70) in found[k] for k in range(400))
    assert len(found[1000]) == len(found[1001]) == 3


def test_no_documents(spark):
    assert drop_boilerplate(spark.createDataFrame([], SCHEMA), "host").count() == 0
