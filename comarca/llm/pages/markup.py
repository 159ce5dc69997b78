"""HTML tag categories and the keywords that identify page sections."""

# Block-level elements, which start a new text block. All other elements are treated as inline.
BLOCK_TAGS = """
    address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul
""".split()

# Elements that have no content and no end tag.
VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is raw text, and elements whose markup is not rendered as text.
RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
NON_RENDERED_TAGS = "audio canvas datalist object select svg template video".split()

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

# Page section -> (semantic tags, keywords in class, id and role attributes).
PAGE_SECTIONS = {
    "content": ("article main", "article content entry main post prose story"),
    "menu": (
        "nav menu",
        "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip toolbar",
    ),
    "header": ("header", "header logo masthead topbar"),
    "footer": ("footer", "colophon contentinfo copyright foot footer legal"),
    "sidebar": (
        "aside",
        "aside complementary popular rail recommended related side sidebar trending widget",
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    ),
    "advert": (
        "",
        "ad ads adsbygoogle advert advertisement advertising adverts banner promo sponsor"
        " sponsored",
    ),
    "form": (
        "form fieldset button label",
        "form login newsletter search signup subscribe",
    ),
    "comments": (
        "",
        "comment commentlist comments discussion disqus replies reply responses",
    ),
    "trimmings": ("", "byline meta share sharing social tags"),
}

# Classes with these prefixes or suffixes describe a state or topic, not the element's role.
STATE_PREFIXES = "category has is no tag with without".split()
STATE_SUFFIXES = "allowed closed disabled enabled free off on open".split()
