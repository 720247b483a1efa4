"""Web archives: WARC records, file I/O, and a store that deduplicates payloads.

A records DataFrame has three binary columns. ``warc_header`` and ``http_header`` each include their
terminating blank line, and ``payload`` is the rest of the content block. ``http_header`` is empty
for records that contain no HTTP message.
"""
