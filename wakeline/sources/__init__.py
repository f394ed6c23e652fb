"""Readers for Parquet tables, CSV directory trees and archive stores."""
