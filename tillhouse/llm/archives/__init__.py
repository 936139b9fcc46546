"""Read (``reader``) and write (``writer``) web archives as indexed ZIP packages (WACZ)."""
