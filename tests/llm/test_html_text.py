"""Pages put together from parts made up for the tests, so that the expected text is known."""

import random

import pytest

from scoutlake.llm.html_text import extract_text, main_text

STORY = [("<p>{}</p>", True), ("<div class='lead'>{}</div>", True), ("<p class='share-price'>{}</p>", True), ("<h2 id=menu-of-the-day>{}</h2>", True),
         ("<blockquote><p>{}</blockquote>", True), ("<ul><li>{}</ul>", True), ("<section class='with-sidebar'><p>{}</p></section>", True),
         ("<header><h1>{}</h1></header>", True), ("<div class='comments'><p>{}</p></div>", False), ("<aside>{}</aside>", False),
         ("<form>{}</form>", False), ("<div class='social-share buttons'>{}</div>", False), ("<footer>{}</footer>", False),
         ("<script>{}</script>", False), ("<div id=ad-slot-3>{}</div>", False)]
AROUND = [("<header><p>{}</p></header>", False), ("<nav><a>{}</a></nav>", False), ("<div role='complementary'>{}</div>", False),
          ("<div class='site-footer'>{}</div>", False), ("<div class='cookie-notice'>{}</div>", False), ("<!-- {} -->", False)]
WRAPPERS = ["{}", "<div class='page with-sidebar'>{}</div>", "<div id='content'>{}</div>", "<body class='promo has-menu'>{}</body>",
            "<div class='banner'><main>{}</main></div>", "<div class='notice'>{}</div>"]


def test_parts_of_a_page():
    rnd = random.Random(6)
    for n in range(400):
        expected, number = [], 0

        def part(form, kept):
            nonlocal number
            number += 1
            if kept:
                expected.append(f"part {number} & more")
            return form.format(f"part  {number}\n&amp; more")

        before = "".join(part(*rnd.choice(AROUND)) for _ in range(rnd.randint(0, 3)))
        story = part("<p>{}</p>", True) + "".join(part(*rnd.choice(STORY)) for _ in range(rnd.randint(0, 8)))
        after = "".join(part(*rnd.choice(AROUND)) for _ in range(rnd.randint(0, 3)))
        page = before + rnd.choice(WRAPPERS).format(f"<article>{story}</article>") + after
        assert main_text(page) == "\n".join(expected), page


@pytest.mark.parametrize("pages", [60, 200, 400])
def test_text_does_not_depend_on_the_size_of_the_site(spark, pages):
    """An ordinary sentence that recurs stays, a template goes, however many pages there are; repeated rows change nothing."""
    def page(i):
        return f"<div><div>Our shop since 1990</div><div><p>Story number {i}</p>{'<p>Prices may vary.</p>' if i % 33 == 0 else ''}</div></div>"
    rows = [(i, f"https://a.example/{i}", page(i)) for i in range(pages)] * 2
    rows += [(pages, "https://b.example/", f"<p>{'word ' * 300_000}</p>")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()
    assert len(got) == len(rows)
    for r in got:
        want = f"Story number {r.page_id}" + ("\nPrices may vary." if r.page_id % 33 == 0 else "")
        assert r.text == (want if r.page_id < pages else " ".join(["word"] * 300_000)) and r.n_chars == len(r.text)
