"""Data quality checks and reports for addresses, street data, matches and geocoder replies."""
