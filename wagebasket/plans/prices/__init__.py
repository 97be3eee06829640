"""Annual, regional, monthly and distributional analyses of food prices."""
