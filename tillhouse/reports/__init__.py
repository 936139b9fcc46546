"""Reports answering the warehouse's nine core business questions."""
