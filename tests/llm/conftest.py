"""The Spark session of ``tests/`` serves these tests too."""
