"""Value domains and distributions for the synthetic warehouse. All ranges are inclusive."""

from datetime import date

# Customers
GENDERS = ("M", "F")
AGE_RANGE = (15, 80)

# Movies
RELEASE_RANGE = (date(2000, 1, 1), date(2026, 12, 31))
LANGUAGES = ("English", "Spanish", "French", "Arabic", "Hindi", "Korean", "Japanese")
COUNTRIES = ("USA", "UK", "France", "India", "Korea", "Japan", "Canada", "Egypt")
GENRES = (
    "Action",
    "Comedy",
    "Drama",
    "Sci-Fi",
    "Horror",
    "Romance",
    "Thriller",
    "Animation",
)
STARS = ("Star A", "Star B", "Star C", "Star D", "Star E")
DIRECTOR_COUNT = 400
CAST_SIZE_RANGE = (2, 6)

# Cinemas: city-to-state mapping and seating capacity per hall
CITY_STATES = {
    "New York": "NY",
    "Los Angeles": "CA",
    "Chicago": "IL",
    "Houston": "TX",
    "Phoenix": "AZ",
    "Philadelphia": "PA",
    "San Antonio": "TX",
    "San Diego": "CA",
    "Dallas": "TX",
    "San Jose": "CA",
    "Austin": "TX",
    "Jacksonville": "FL",
}
CAPACITY_RANGE = (80, 350)

# Promotions, with discounts in percent
PROMOTION_TYPES = ("None", "Student", "Weekend", "Holiday", "Member", "BOGO")
DISCOUNT_RANGE = (5, 35)

# Showings: time-of-day slots with a placeholder date
SHOWINGS_PER_HOUR = 3
SHOWING_MINUTES = (0, 15, 30, 45)
SHOWING_DATE = date(2014, 1, 1)

# Transactions: sales channels, payment methods, and ticket count and unit price distributions
PROMOTED_SHARE = 0.35
ONLINE_SHARE = 0.45
BROWSERS = ("Chrome", "Safari", "Firefox", "Edge", "Opera", "Brave")
ONLINE_PAYMENTS = ("Card", "ApplePay", "GooglePay", "PayPal")
OFFLINE_PAYMENTS = ("Cash", "Card")
TICKET_SHARES = {1: 0.55, 2: 0.25, 3: 0.10, 4: 0.06, 5: 0.03, 6: 0.01}
UNIT_PRICE_LOG_MEAN = 2.3
UNIT_PRICE_LOG_STDDEV = 0.25
