"""CDC message sources and their starting offsets."""
