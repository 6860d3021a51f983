SELECT Subject, Type, Weight, found FROM w
