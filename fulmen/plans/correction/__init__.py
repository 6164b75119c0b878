"""Jobs that apply and analyse the parallax and light travel time corrections to the products."""
