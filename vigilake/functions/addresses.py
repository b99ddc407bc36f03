"""SQL expressions for IPv4 addresses and CIDR blocks."""

from vigilake.functions.text import full_match

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
IPV4_CIDR = rf"{IPV4}/(?:3[0-2]|[12]?\d)"


def is_ipv4(text: str) -> str:
    """Check whether the string is a dotted-decimal IPv4 address without leading zeros."""
    return full_match(text, IPV4)


def is_ipv4_cidr(text: str) -> str:
    """Check whether the string is an IPv4 CIDR block with a prefix length from 0 to 32."""
    return full_match(text, IPV4_CIDR)


def ipv4_to_long(text: str) -> str:
    """Convert an IPv4 address to a long, or null if the address is invalid."""
    ip_long = f"aggregate(split({text}, '[.]'), 0L, (total, octet) -> total * 256 + int(octet))"
    return f"CASE WHEN {is_ipv4(text)} THEN {ip_long} END"


def long_to_ipv4(ip_long: str) -> str:
    """Convert a long to a dotted-decimal IPv4 address."""
    octets = (f"string(shiftright({ip_long}, {bits}) & 255)" for bits in (24, 16, 8, 0))
    return "(" + " || '.' || ".join(octets) + ")"


def apply_netmask(ip_long: str, prefix_length: str) -> str:
    """Clear the host bits of a numeric IPv4 address."""
    return (
        f"shiftleft(shiftright({ip_long}, 32 - {prefix_length}), 32 - {prefix_length})"
    )
