"""Readers and writers: landed pages, card tables and the date-partitioned lake."""
