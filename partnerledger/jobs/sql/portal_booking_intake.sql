{{streaming/portal_booking_stream}}
