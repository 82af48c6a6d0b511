"""Data-quality reports on ingested data, city names and warehouse coverage."""
