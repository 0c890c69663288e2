"""Batch and streaming address geocoding on Spark."""

from curbline.dataset import Dataset
from curbline.geocoder.geocode import geocode, geocode_single
from curbline.geocoder.index import StreetIndex
from curbline.geocoder.parse import parse_addresses
from curbline.geocoder.replies import geocode_from_replies
from curbline.geocoder.suffixes import load_suffixes
from curbline.schemas import GEOCODE_SCHEMA
from curbline.session import build_session

__all__ = [
    "GEOCODE_SCHEMA",
    "Dataset",
    "StreetIndex",
    "build_session",
    "geocode",
    "geocode_from_replies",
    "geocode_single",
    "load_suffixes",
    "parse_addresses",
]
