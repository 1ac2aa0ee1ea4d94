"""Reports and audiences built on visits and features."""
