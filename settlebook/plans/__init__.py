"""End-to-end pipelines for running the close, loading deliveries and applying late bookings."""
