"""The staging layer and four fact tables (marts), with full and incremental refresh."""
