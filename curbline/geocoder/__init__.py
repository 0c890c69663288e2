"""Join-based geocoder: address parsing, street indexing and address-to-street matching."""
