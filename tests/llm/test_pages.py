"""Text extraction from pages made up for the test: odd names, open elements, very wide and deep ones."""

import json
import random
import time

import pytest

from starload.llm.pages import align, extract_text, induce, main_text, read_page

FRAME = "<html><head><title>t</title></head><body><nav>menu</nav>{}<footer>end</footer></body></html>"


def text_of(html, pages=3):
    """Text with a wrapper from a few copies of the page, and without one."""
    wrapper = json.dumps(induce([read_page(html) for _ in range(pages)]))
    found = main_text(html, wrapper)
    assert found == main_text(html, None)
    return found


@pytest.mark.parametrize("inner, expected", [
    ("<div class='post-header'><h1>Title</h1></div><p>Text</p>", "Title\nText"),
    ("<section class='social-policy'><p>Policy</p></section><section id='search'><p>Search</p></section>", "Policy\nSearch"),
    ("<button>Share<p>Text</p><p>More</p>", "Text\nMore"),
    ("<div><button>Share</div><div>Text</div>", "Text"),
    ("<button><div>icon</div></button><p>Text</p>", "Text"),
    ("<p>Text</p><div class='comments-area'>reader</div><div class='ad'>buy</div><div class='post-footer'>tags</div><form>mail</form>", "Text"),
])
def test_only_clear_regions_leave_an_article(inner, expected):
    assert text_of(FRAME.format(f"<article>{inner}</article>")) == expected


@pytest.mark.parametrize("inner, expected", [
    ("<table>" + "<tr><td>cell</td><td>x</td></tr>" * 2500 + "</table>", "\n".join(["cell", "x"] * 2500)),
    ("<div>" * 5000 + "<p>deep</p>" + "</div>" * 5000 + "<p>after</p>", "deep\nafter"),
    ("".join(f"<div class='c{'ab'[k % 2]}'>{k}</div>" for k in range(4000)), "\n".join(map(str, range(4000)))),
])
def test_very_wide_and_deep_pages(inner, expected):
    html = FRAME.format(f"<article>{inner}</article>")
    assert main_text(html, None) == expected
    wrapper = json.dumps(induce([read_page(html)] * 2))
    start = time.process_time()
    assert main_text(html, wrapper) == expected
    assert time.process_time() - start < 1


def test_a_rare_layout_has_its_own_template(spark):
    """One page in twenty has another layout, whose notice must still count as template."""
    def page(k):
        if k % 20:
            return FRAME.format(f"<div><h2>Title {k}</h2><p>{'common text ' * 9}{k}</p></div>")
        return FRAME.format(f"<center><div>Made-up notice of this layout</div><div><p>{'rare text ' * 9}{k}</p></div></center>")

    rows = [(k, f"https://made.up/{k}", page(k)) for k in range(600)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for r in got:
        assert r.text == (f"Title {r.page_id}\n{'common text ' * 9}{r.page_id}" if r.page_id % 20 else f"{'rare text ' * 9}{r.page_id}")


@pytest.mark.parametrize("width", [5, 40, 80])
def test_trees_of_any_width_have_the_largest_match(width):
    """Rows of random containers against the sum worked out one pair at a time."""
    def size(x, y):
        if x.label != y.label:
            return 0
        best = [0] * (len(y.boxes) + 1)
        for p in x.boxes:
            last = best[:]
            for j, q in enumerate(y.boxes):
                best[j + 1] = max(last[j + 1], best[j], last[j] + size(p, q))
        return best[-1] + 1

    rng = random.Random(width)
    parts = ["<div></div>", "<section></section>", "<div><ul></ul></div>", "<div><ol></ol><ul></ul></div>", "<section><ol></ol></section>"]
    for _ in range(5):
        a, b = (read_page("".join(rng.choices(parts, k=width))) for _ in range(2))
        found = align(a, b)
        assert len(found) == size(a, b) and all(x.label == y.label for x, y in found)
        places = sorted((a.boxes.index(x), b.boxes.index(y)) for x, y in found if x in a.boxes and y in b.boxes)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(places, places[1:]))
