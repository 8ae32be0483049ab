"""Image-list picking as Column expressions (no Python on executors)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.text import WS_RUN

# Hosts whose images are preferred for display, and the image used when none fits.
TRUSTED_IMAGE_HOSTS = ["media-cdn.example", "pics.auctionimg.example"]
PLACEHOLDER_IMAGE = "https://placeholder.example/no-image.svg"

_EDGE = r"^" + WS_RUN + r"|" + WS_RUN + r"$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def image_entries(urls: Column | str) -> Column:
    """Comma-separated entries, each trimmed, empty ones dropped."""
    parts = F.split(_col(urls), ",")
    trimmed = F.transform(parts, lambda x: F.regexp_replace(x, _EDGE, ""))
    return F.filter(trimmed, lambda x: x != "")


def percent_decode(c: Column) -> Column:
    """Decode ``%XX`` escapes as UTF-8; ``+`` and malformed escapes stay as written."""
    keep_plus = F.replace(c, F.lit("+"), F.lit("%2B"))
    keep_bad = F.regexp_replace(keep_plus, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(keep_bad), c)


def best_image_url(
    urls: Column | str,
    hosts: list[str] | None = None,
    placeholder: str = PLACEHOLDER_IMAGE,
) -> Column:
    """First decoded entry that contains a trusted host anywhere, else the placeholder.

    The host test is a plain substring match: it ranks images for display and
    is not a security check.
    """
    hosts = hosts or TRUSTED_IMAGE_HOSTS
    decoded = F.transform(image_entries(urls), percent_decode)

    def trusted(x: Column) -> Column:
        cond = F.lit(False)
        for h in hosts:
            cond = cond | x.contains(h)
        return cond

    return F.coalesce(F.get(F.filter(decoded, trusted), 0), F.lit(placeholder))


def first_image_url(urls: Column | str, placeholder: str = PLACEHOLDER_IMAGE) -> Column:
    """First non-blank entry as written (trimmed, not decoded), else the placeholder."""
    return F.coalesce(F.get(image_entries(urls), 0), F.lit(placeholder))
