"""DataFrame transformations for parsing, collection, reports and detections."""
