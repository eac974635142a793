"""Per-page readers: the raw strings and presence flags each page kind shows.

These are the only Python that touches HTML.  They run inside Arrow-batched
``mapInArrow`` tasks (see ``shelfspark.operators.extract``), return plain
values and never raise on broken markup; typing happens later in Spark
expressions.
"""

from __future__ import annotations

from shelfspark.functions.html_dom import Document, select, select_fields, select_one
from shelfspark.profile import Selectors

_SEL = Selectors()


def _text(node):
    return None if node is None else node.text()


def read_search_page(html: str, sel: Selectors = _SEL):
    """(has_slot, title_text) of a search page."""
    with Document(html) as doc:
        slot = doc.first_path(sel.search_root_id, sel.search_slot_path)
        if slot is None:
            return False, None
        return True, _text(select_one(slot, sel.search_title))


def read_product_page(html: str, sel: Selectors = _SEL) -> dict:
    """Byline, tags, mean rating, histogram and rating count of a product page."""
    with Document(html) as doc:
        root = doc.root
        average = doc.first_path(sel.medley_id, sel.average_path)
        return {
            "has_byline": bool(doc.by_id(sel.byline_id)),
            "has_average": average is not None,
            "has_histogram": doc.first_path(sel.medley_id, sel.histogram_path) is not None,
            "has_count": bool(doc.by_id(sel.count_id)),
            "brand_text": _text(select_one(root, sel.brand)),
            "tag_texts": [n.text() for n in select(root, sel.tags)],
            "average_text": _text(average),
            "histogram_texts": [n.text() for n in select(root, sel.histogram_cells)],
            "count_text": _text(select_one(root, sel.count)),
        }


def read_header_page(html: str, sel: Selectors = _SEL):
    """Text of the review-count header, or None."""
    with Document(html) as doc:
        return _text(doc.first_path(sel.header_root_id, sel.header_path))


def _raw(node):
    return None if node is None else node.raw_text()


def read_review_page(html: str, sel: Selectors = _SEL):
    """(has_list, reviews) of a review-list page.

    Each review is read inside its own block, so a field missing from one
    review never shifts values onto another.  Text keeps its white space.
    """
    with Document(html) as doc:
        container = doc.first_by_id(sel.review_list_id)
        if container is None:
            return False, []
        reviews = []
        first = {"name": sel.review_name, "star": sel.review_star, "title": sel.review_title,
                 "date": sel.review_date, "model": sel.review_variant, "comment": sel.review_body}
        every = {"images": sel.review_images, "videos": sel.review_videos}
        for position, block in enumerate(select(container, sel.review_block), start=1):
            f = select_fields(block, first, every)
            reviews.append({
                "position": position,
                "id": block.get("id"),
                "name_text": _raw(f["name"]),
                "star_text": _raw(f["star"]),
                "title_text": _raw(f["title"]),
                "date_text": _raw(f["date"]),
                "model_text": _raw(f["model"]),
                "comment_text": _raw(f["comment"]),
                "images": [t.get("src") for t in f["images"] if t.get("src") is not None],
                "videos": [v.get("value") for v in f["videos"] if v.get("value") is not None],
            })
        return True, reviews


def blank_reviews(html: str, ids, sel: Selectors = _SEL) -> str:
    """The page with nothing left of the reviews in ``ids`` but an empty block each.

    The empty blocks keep the other reviews' positions.  A review whose markup
    is left open holds the ones after it; those stay.
    """
    tag, *classes = sel.review_block.split(".")
    empty = f'<{tag} class="{" ".join(classes)}"></{tag}>'
    kept, pos, around = [], 0, []

    def go_to(place: int) -> None:
        nonlocal pos
        if not (around and around[-1].get("id") in ids):
            kept.append(html[pos:place])
        pos = place

    def leave_blocks_before(place: int) -> None:
        while around and (around[-1].end or len(html)) <= place:
            go_to(around[-1].end or len(html))
            around.pop()

    for block in select(Document(html).root, sel.review_block):
        leave_blocks_before(block.start)
        go_to(block.start)
        around.append(block)
        if block.get("id") in ids:
            kept.append(empty)
    leave_blocks_before(len(html))
    go_to(len(html))
    return "".join(kept)
