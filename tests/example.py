"""A sample dataset small enough to verify by hand. All names and purchases are synthetic."""

WIDE_LINES = [
    "1,x,x,x,Alder,A,PAPER,10.50,SHOP ONE,03/04/2021 12:00:00 AM,x,OFFICE,10",
    "1,x,x,x,Alder,A,PAPER,10.50,SHOP ONE,03/04/2021 12:00:00 AM,x,OFFICE,10",
    "1,x,x,x,Alder,A,REFUND,-10.50,SHOP ONE,03/05/2021 12:00:00 AM,x,OFFICE,10",
    "1,x,x,x,Alder,A,LUNCH,8,CAFE TWO,3/6/2021,x,FOOD,20",
    "2,x,x,x,Birch,B,LUNCH,9,CAFE TWO,03/06/2021 12:00:00 AM,x,FOOD,20",
    "2,x,x,x,Birch,B,LUNCH,7,CAFE TWO,03/07/2021 12:00:00 AM,x,FOOD,20,extra",
    "3,x,x,x,Cedar,C,ROOM,120,INN THREE,03/08/2021 12:00:00 AM,x,HOTEL,30",
    '3,x,x,x,Cedar,C,PIPE 3" STEEL,15,YARD FOUR,03/08/2021 12:00:00 AM,x,TOOLS,40',
    "0,x,x,x,Nobody,N,FUEL,30,PUMP FIVE,03/09/2021 12:00:00 AM,x,FUEL,50",
]
COMPACT_LINES = [
    ",".join(line.split(",")[index] for index in (0, 4, 5, 6, 7, 8, 9, 12, 11))
    for line in WIDE_LINES
]
RATINGS = [
    (0, 50, 1.0),
    (1, 10, 1.5),
    (1, 20, 0.5),
    (2, 20, 2.0),
    (3, 30, 0.5),
    (3, 40, 0.5),
]

# Item 30 has no description, and item 40 is missing from the catalog.
CATALOG_LINES = ["10,STATIONERY", "20,DINING", "30,", "50,PETROL"]
CATALOG_ROWS = [(10, "STATIONERY"), (20, "DINING"), (30, None), (50, "PETROL")]

USER_VECTORS = {0: [1, 1], 1: [1, 0], 2: [0, 1], 3: [0.5, 0.5]}
ITEM_VECTORS = {10: [1, 0], 20: [0.5, 1], 30: [0.5, 0.25], 40: [0, 0.75], 50: [2, 2]}

STORED_OFFERS = [(1, "OLD", 0.1), (3, "KEEP", 0.2), (9, "STALE", 0.3)]
