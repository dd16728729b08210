from .tables import feed_path, read_feed, scan_csv, scan_text, stream_feed

__all__ = ["feed_path", "read_feed", "scan_csv", "scan_text", "stream_feed"]
